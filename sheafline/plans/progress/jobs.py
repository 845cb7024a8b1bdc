"""Jobs that report harvest progress."""

from pyspark.sql import DataFrame, SparkSession

from sheafline.operators import progress, status
from sheafline.plans.inputs import read_chain_states, read_flags
from sheafline.protocol import CHAIN_KEY
from sheafline.sources.published import Outputs
from sheafline.sources.tables import read_table


def page_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each logged page using the progress rule, up to the page that ends its chain."""
    return progress.compute_page_outcomes(read_table(spark, sf_dir, "page_log"))


def page_outcomes_repaired(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify pages so that single-page and empty sets complete and refetched pages count once."""
    return progress.compute_page_outcomes(
        read_table(spark, sf_dir, "page_log"), repaired=True
    )


def running_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute the running record count of every chain from its page log."""
    return progress.compute_running_progress(read_table(spark, sf_dir, "page_log"))


def size_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pages whose advertised list size differs from their chain's initial list size."""
    return progress.find_size_drift(read_table(spark, sf_dir, "page_log"))


def set_progress(
    spark: SparkSession, sf_dir: str, *, repaired: bool = False
) -> DataFrame:
    """Return the state and the received and expected record counts for each run and set."""
    return read_chain_states(spark, sf_dir, repaired=repaired).select(
        *CHAIN_KEY, "state", "n_pages", "seen", "expected", "last_cursor", "last_token"
    )


def upsert_set_status(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the logged updates to the done flags with last-write-wins semantics.

    Writes ``set_status``.
    """
    outputs = Outputs(spark, output_dir, "upsert-set-status")
    return outputs.publish("set_status", read_flags(spark, sf_dir))


def harvest_complete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each run is complete: all its sets are done and no work is queued."""
    return status.harvest_complete(
        read_table(spark, sf_dir, "harvest_runs"),
        read_flags(spark, sf_dir),
        read_table(spark, sf_dir, "request_queue"),
        read_table(spark, sf_dir, "parser_queue"),
    )
