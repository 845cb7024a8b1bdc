"""Author centrality in the author-paper network."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheafline.operators.network import AuthorNetwork, Relay
from sheafline.sources.scratch import ScratchTables

# Each iteration references the state twice, so the query plan doubles until the next checkpoint.
_CHECKPOINT_INTERVAL = 2


def author_rank(
    network: AuthorNetwork, damping: float = 0.85, tolerance: float = 4e-4
) -> DataFrame:
    """Compute PageRank for a random walk from an author to one of their papers to one of its authors.

    Scores average 1, and each is within the relative ``tolerance`` of its limit. This holds once
    another step of the walk would change no score by more than ``tolerance * (1 - damping)``.

    The transition matrix has real eigenvalues between 0 and 1, so the Chebyshev semi-iterative
    method applies (Golub and Varga, 1961). It needs about a quarter as many iterations as plain
    power iteration.
    """
    scratch = ScratchTables(network.authors.sparkSession, "author-rank")
    score = F.col("score")
    prev_score = F.col("earlier")
    residual = (1 - damping) + damping * F.col("received") - score
    state = network.authors.withColumns({"score": F.lit(1.0), "earlier": F.lit(1.0)})
    with Relay(network.mentions) as relay:
        for iteration, (step_size, momentum) in enumerate(
            _chebyshev_weights(damping), 1
        ):
            contributions = relay.send(
                state, score / F.col("n_papers"), at_paper=F.avg, at_author=F.sum
            )
            state = state.join(contributions, ["node", "n_papers"]).select(
                "node",
                "n_papers",
                (
                    prev_score + momentum * (score + step_size * residual - prev_score)
                ).alias("score"),
                score.alias("earlier"),
                residual.alias("change"),
            )
            if iteration % _CHECKPOINT_INTERVAL == 0:
                state = scratch.save(state)
                if state.where(F.abs("change") > tolerance * (1 - damping)).isEmpty():
                    break
    final_scores = state.select("node", (prev_score + F.col("change")).alias("score"))
    return network.authors.join(final_scores, "node").select(
        "author", "n_papers", "score"
    )


def _chebyshev_weights(damping: float) -> Iterator[tuple[float, float]]:
    """Yield the step size and momentum (extrapolation weight) for each iteration."""
    step_size = 2 / (2 - damping)
    spectral_radius = damping / (2 - damping)
    yield step_size, 1.0
    momentum = 2.0
    while True:
        momentum = 1 / (1 - spectral_radius**2 * momentum / 4)
        yield step_size, momentum
