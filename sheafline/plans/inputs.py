"""Views of the input tables shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession

from sheafline.operators import progress, status
from sheafline.sources.queues import read_envelope_queue
from sheafline.sources.tables import read_table


def _read_flag_tables(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, input_dir, "set_status"), read_table(
        spark, input_dir, "set_updates"
    )


def read_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the done flags with all logged updates applied."""
    return status.merge_flags(*_read_flag_tables(spark, input_dir))


def read_registered_chains(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the chains that have a done flag. The result may contain duplicates."""
    return status.registered_chains(*_read_flag_tables(spark, input_dir))


def read_logged_states(
    spark: SparkSession, input_dir: str, *, repaired: bool = False
) -> DataFrame:
    """Return the state of each chain that has logged pages."""
    page_log = read_table(spark, input_dir, "page_log")
    return progress.chain_states(
        progress.apply_progress_rule_to_log(page_log, repaired=repaired)
    )


def read_chain_states(
    spark: SparkSession, input_dir: str, *, repaired: bool = False
) -> DataFrame:
    """Return the state of each chain that has logged pages or a done flag."""
    logged_states = read_logged_states(spark, input_dir, repaired=repaired)
    return progress.with_pending_chains(
        logged_states, read_registered_chains(spark, input_dir)
    )


def read_queue(
    spark: SparkSession, input_dir: str, queue_name: str, envelope_dir: str | None
) -> DataFrame:
    """Read the named queue, or another job's envelopes if ``envelope_dir`` is given."""
    if envelope_dir is None:
        return read_table(spark, input_dir, queue_name)
    return read_envelope_queue(spark, envelope_dir)
