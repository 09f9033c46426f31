"""Checkpointed ranking and recommendation job that can resume after an application failure."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators import ranking, recommend
from kithgraph.operators.graph import Graph
from kithgraph.operators.interests import extract_interests
from kithgraph.plans.links import LabelPropagation
from kithgraph.plans.parallel import run_concurrently
from kithgraph.plans.scratch import write_measured
from kithgraph.sources import files, text
from kithgraph.sources.tables import CommitLog

_ITERATION = "iteration-"
_DRAFTS = "drafts"
_DONE = "done"


@dataclass(frozen=True)
class RunProgress:
    """Progress of a run before and after one ``start`` call. ``resumed_after`` is 0 for a new run."""

    resumed_after: int
    completed: int
    done: bool


def _fingerprint(distinct_df: DataFrame) -> str:
    """Return a fingerprint of distinct rows that is independent of row order and partitioning."""
    row_hash = F.xxhash64(F.to_json(F.struct(*distinct_df.columns)))
    return "{}.{}".format(
        *distinct_df.agg(F.count("*"), F.hex(F.bit_xor(row_hash))).first()
    )


class ResumableRun:
    """A run that checkpoints ranks and candidates to ``run_path`` as one batch after each iteration.

    Restarting with the same arguments resumes after the last committed iteration; a partially
    written iteration has no commit marker and is ignored. The run is marked done once both outputs
    are complete, after which restarting is a no-op. Restarts with different edges, profiles or
    iteration counts are rejected, as are existing output directories that this run did not write.
    """

    def __init__(
        self,
        graph: Graph,
        profiles: DataFrame,
        run_path: str,
        ranks_path: str,
        recommendations_path: str,
        iterations: int = ranking.ITERATIONS,
        null_text: str = "",
    ):
        ranking.validate_iterations(iterations)
        self._spark = graph.spark
        self._graph = graph
        self._profiles = profiles
        self._run_path = run_path
        self._iterations = iterations
        self._null_text = null_text
        self._outputs = (ranks_path, recommendations_path)

    def start(self, stop_after: int | None = None) -> RunProgress:
        """Run to completion, or pause once iteration ``stop_after`` is checkpointed."""
        log = CommitLog(self._spark, self._run_path)
        resumed_after = sum(name.startswith(_ITERATION) for name in log.commits)
        seed_batch_name = self._identity(log)
        if _DRAFTS in log:
            self._publish(log)
            return RunProgress(resumed_after, resumed_after, done=True)
        files.require_paths_absent(self._spark, *self._outputs)
        target_iteration = (
            self._iterations
            if stop_after is None
            else min(stop_after, self._iterations)
        )
        last_iteration = max(resumed_after, target_iteration)
        seeds = self._seeds(log, seed_batch_name)
        ranks, labels = self._iterate(log, seeds, resumed_after, last_iteration)
        if last_iteration == self._iterations:
            log.commit(
                _DRAFTS,
                partial(
                    self._write_drafts,
                    ranks,
                    recommend.best_across_topics(labels, seeds),
                ),
            )
            self._publish(log)
        return RunProgress(resumed_after, last_iteration, done=_DONE in log)

    def _identity(self, log: CommitLog) -> str:
        """Derive the seed batch name from the inputs. Raise if the log belongs to a run with different inputs."""
        batch_name = f"seeds-{_fingerprint(self._graph.edges)}-{_fingerprint(self._profiles.distinct())}-{self._iterations}"
        if log.commits and batch_name not in log:
            raise ValueError(
                f"{self._run_path} belongs to a run with another graph, profiles or iteration count"
            )
        return batch_name

    def _seeds(self, log: CommitLog, batch_name: str) -> DataFrame:
        """Return the seed candidates, saving them on the first start because checkpoints store only labels."""
        seeds = recommend.label_seeds(
            recommend.seed_candidates(self._graph, extract_interests(self._profiles))
        )
        log.commit(
            batch_name, lambda attempt: seeds.write.parquet(f"{log.root}/{attempt}")
        )
        return self._spark.read.schema(seeds.schema).parquet(log.folder(batch_name))

    def _iterate(
        self, log: CommitLog, seeds: DataFrame, resumed_after: int, last_iteration: int
    ) -> tuple[DataFrame, DataFrame]:
        initial_state = {
            "ranks": ranking.init_uniform_ranks(self._graph),
            "candidates": recommend.starting_labels(seeds),
        }

        def load_state(iteration: int, state_name: str) -> DataFrame:
            if not iteration:
                return initial_state[state_name]
            checkpoint_dir = log.folder(f"{_ITERATION}{iteration}")
            return self._spark.read.schema(initial_state[state_name].schema).parquet(
                f"{checkpoint_dir}/{state_name}"
            )

        pagerank = ranking.build_pagerank_iteration(self._graph)
        with self._graph.packed_links as edges, recommend.topic_links(
            self._graph, seeds
        ) as topic_edges:
            label_propagation = LabelPropagation(topic_edges, recommend.BY_TOPIC)

            def checkpoint_iteration(iteration: int, attempt: str) -> None:
                ranks = pagerank.step(edges, load_state(iteration - 1, "ranks"))
                candidates = label_propagation.step(
                    load_state(iteration - 1, "candidates")
                )
                run_concurrently(
                    self._spark,
                    partial(write_measured, ranks, f"{log.root}/{attempt}/ranks", {}),
                    partial(
                        write_measured,
                        candidates,
                        f"{log.root}/{attempt}/candidates",
                        {},
                    ),
                )

            for iteration in range(resumed_after + 1, last_iteration + 1):
                log.commit(
                    f"{_ITERATION}{iteration}", partial(checkpoint_iteration, iteration)
                )
        return load_state(last_iteration, "ranks"), load_state(
            last_iteration, "candidates"
        )

    def _write_drafts(
        self, ranks: DataFrame, recommendations: DataFrame, attempt: str
    ) -> None:
        profiled_recommendations = recommend.for_profiled_vertices(
            self._graph, self._profiles, recommendations
        )
        for path, df in zip(
            self._outputs,
            (ranks.select("user_id", "page_rank"), profiled_recommendations),
        ):
            text.tsv_writer(df, self._null_text)(files.get_staging_path(path, attempt))

    def _publish(self, log: CommitLog) -> None:
        """Move staged outputs into place. An existing output belongs to this run only if its staging path is gone."""
        staging_paths = {
            path: files.get_staging_path(path, log.commits[_DRAFTS].attempt)
            for path in self._outputs
        }
        pending_paths = [
            path
            for path, staging_path in staging_paths.items()
            if files.exists(self._spark, staging_path)
        ]
        files.require_paths_absent(self._spark, *pending_paths)
        for path in self._outputs:
            if path in pending_paths:
                files.rename(self._spark, staging_paths[path], path)
            elif not files.exists(self._spark, path):
                raise ValueError(
                    f"{self._run_path} has written its outputs already, and {path} is not among them"
                )
        log.commit(_DONE, lambda attempt: None)
