"""Run a full harvest cycle as one job, with each stage reading the previous stage's output."""

from pyspark.sql import DataFrame, SparkSession

from sheafline.operators import harvest
from sheafline.plans.decoding.jobs import read_responses
from sheafline.plans.fetching.jobs import dispatch_requests
from sheafline.plans.handover import publish_response_envelopes
from sheafline.plans.harvest.jobs import bootstrap_harvest, parse_and_advance
from sheafline.protocol import CHAIN_KEY
from sheafline.sources.published import Outputs, read_published, run_concurrently
from sheafline.sources.queues import read_work_list
from sheafline.sources.tables import read_table


def harvest_cycle(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    repaired: bool = False,
    landing_dir: str | None = None,
) -> DataFrame:
    """Bootstrap, dispatch, ingest, enqueue, parse and dispatch again; return the request history.

    Set listings are read from ``responses``, as are the fetcher's responses unless ``landing_dir``
    is given. A request is ``waiting`` if it is the latest request of an unfinished set.

    Each stage writes to its own directory: ``bootstrap``, ``first_dispatch``, ``ingest``,
    ``enqueue``, ``parse`` and ``next_dispatch``. The ``set_status`` table, with each set's done
    flag, and the ``drift`` table are written alongside them.
    """
    outputs = Outputs(spark, output_dir, "harvest-cycle")
    output_path = outputs.path

    def dispatch(stage: str, source_stage: str) -> DataFrame:
        dispatch_requests(
            spark,
            sf_dir,
            output_path(stage),
            envelope_dir=output_path(f"{source_stage}/requests"),
        )
        return read_work_list(spark, output_path(f"{stage}/work_list"))

    def bootstrap_and_dispatch() -> tuple[DataFrame, DataFrame]:
        initial_chains = bootstrap_harvest(spark, sf_dir, output_path("bootstrap"))
        return initial_chains, dispatch("first_dispatch", "bootstrap")

    (chains, first_work_list), _ = run_concurrently(
        spark,
        bootstrap_and_dispatch,
        lambda: read_responses(
            spark, sf_dir, output_path("ingest"), landing_dir=landing_dir
        ),
    )
    responses = read_table(spark, output_path("ingest"), "responses")
    runs = read_table(spark, sf_dir, "harvest_runs")
    queue_dir = output_path("enqueue/envelopes")
    publish_response_envelopes(
        responses, runs, queue_dir, repaired=repaired, chains=chains
    )
    outcomes = parse_and_advance(
        spark, sf_dir, output_path("parse"), repaired=repaired, envelope_dir=queue_dir
    )
    work_list = first_work_list.union(dispatch("next_dispatch", "parse"))

    flags, drift = outputs.publish_all(
        set_status=harvest.derive_flags_from_outcomes(chains, outcomes),
        drift=read_published(spark, output_path("parse/drift")),
    ).values()
    finished_chains = (
        flags.where("done").select(*CHAIN_KEY).union(drift.select(*CHAIN_KEY))
    )
    return harvest.build_request_history(work_list, responses, finished_chains)
