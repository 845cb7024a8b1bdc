"""Convert papers to documents for a document database and read them back."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafline.functions.text import null_to_empty, null_to_empty_array, null_to_zero
from sheafline.functions.times import utc_text

# Schema of a paper document.
DOCUMENT_FIELDS = """
    paper_id string, title string, publish_date string, authors array<string>,
    categories array<string>, `set` string, abstract_text string,
    versions array<struct<version_num:int, submission_date:string>>
"""


def as_documents(papers: DataFrame) -> DataFrame:
    """Convert the paper store to documents, with string dates and no nulls at any nesting level."""

    def format_version(version: Column) -> Column:
        return F.struct(
            null_to_zero(version["version_num"]).alias("version_num"),
            null_to_empty(utc_text(version["submission_date"])).alias(
                "submission_date"
            ),
        )

    fields = {
        "paper_id": F.col("paper_id"),
        "title": null_to_empty("title"),
        "publish_date": null_to_empty(F.col("publish_date").cast("string")),
        "authors": null_to_empty_array(F.transform("authors", null_to_empty)),
        "categories": null_to_empty_array(F.transform("categories", null_to_empty)),
        "set": F.col("set_spec"),
        "abstract_text": null_to_empty("abstract_text"),
        "versions": null_to_empty_array(F.transform("versions", format_version)),
    }
    return papers.select(*(value.alias(name) for name, value in fields.items()))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read documents from a directory of JSON Lines files."""
    return spark.read.schema(DOCUMENT_FIELDS).json(path)
