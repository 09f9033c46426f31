"""Build a dataset's Merkle manifest: a root hash that commits to every row, plus per-row inclusion proofs.

Each row is a leaf, ordered by id in one tree per group (language by default). The roots of those trees,
the subroots, are the leaves of a top-level tree whose root identifies the dataset. Digests are
lowercase hex SHA-256 strings, and a parent is the hash of its children's concatenated digests.

Leaf positions come from a rank query (:mod:`kithgraph.llm.bitmap_rank`). Dividing a position by the
fan-out gives the key of its sibling set (``run``), and the remainder gives its slot in that set, so each
level is a single aggregation into slot arrays. Proofs are propagated top-down per run and only reach
their full size in the last step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.bitmap_rank import rank_ids
from kithgraph.llm.frames import discard, quote_identifier, snapshot, with_serial_id
from kithgraph.plans.ordering import row_number_by_range
from kithgraph.plans.scratch import Snapshot

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 8

_PROOF_TYPE = "array<struct<before: string, after: string>>"
_PROOF_COLUMNS = ("doc_id", "leaf", "subroot", "root", "proof")


def compute_leaves(
    documents: DataFrame, fields: Sequence[str] = FIELDS, group: str = "lang"
) -> DataFrame:
    """Return ``(group, doc_id, leaf)`` for each row, which is sufficient to rebuild a :class:`Manifest`.

    A leaf is the hash of the encoded fields. Nulls are encoded as ``-`` and other values as their UTF-8
    byte length, a colon and their text, so empty strings and nulls hash differently. ``group`` is ``-`` for
    null and otherwise ``=`` followed by the value, which sorts nulls first. Other columns are ignored.
    """

    def encode_field(name: str) -> Column:
        value = F.col(quote_identifier(name)).cast("string")
        return F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )

    group_key = F.coalesce(
        F.concat(F.lit("="), F.col(quote_identifier(group)).cast("string")), F.lit("-")
    )
    return documents.select(
        group_key.alias("group"),
        "doc_id",
        F.sha2(F.concat(*map(encode_field, fields)), 256).alias("leaf"),
    )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof. It matches the dataset's root only if the leaf is authentic."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, step: F.sha2(
            F.concat(step["before"], digest, step["after"]), 256
        ),
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash all sibling digests in a proof, concatenated level by level and from left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""
        ),
        256,
    )


class _MerkleForest:
    """One Merkle tree per group over ``(group, position, digest)``, stored as a table of sibling runs per level.

    A run is flagged ``last`` if it is the first in its level and holds a single node, the group's root.
    """

    def __init__(self, nodes: DataFrame, fan_out: int):
        self._fan_out, self._levels = fan_out, []
        self._run = F.expr(f"position div {fan_out}")
        self._slot = (F.col("position") % fan_out).cast("int")
        digests_by_slot = F.map_from_entries(
            F.collect_list(F.struct(self._slot, "digest"))
        ).alias("keyed")
        slots = F.transform(
            F.sequence(F.lit(0), F.size("keyed") - 1), lambda slot: F.col("keyed")[slot]
        )
        while True:
            runs = nodes.groupBy("group", self._run.alias("run")).agg(digests_by_slot)
            level_rows = runs.select(
                "group",
                "run",
                slots.alias("slots"),
                F.expr("run = 0 AND size(keyed) = 1 AS last"),
            )
            self._levels.append(level := snapshot(level_rows, ended=F.count_if("last")))
            if level.metrics["ended"] == level.metrics["count"]:
                return
            non_root_runs = level.rows.filter(~F.col("last"))
            nodes = non_root_runs.selectExpr(
                "group", "run AS position", "sha2(array_join(slots, ''), 256) AS digest"
            )

    def roots(self) -> DataFrame:
        """Return the root of each group as ``(group, digest)``."""
        return (
            Snapshot.union(self._levels)
            .filter(F.col("last"))
            .selectExpr("group", "slots[0] AS digest")
        )

    def _below(self, run_proofs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Join each node to its run's ``subroot`` and ``proof``, prepending the node's siblings to the proof."""
        parents = run_proofs.selectExpr(
            "group",
            "run AS parent",
            "slots AS siblings",
            "last AS alone",
            "subroot",
            "proof",
        )
        step = F.struct(
            F.array_join(F.slice("siblings", 1, self._slot), "").alias("before"),
            F.array_join(F.slice("siblings", self._slot + 2, self._fan_out), "").alias(
                "after"
            ),
        )
        proof = F.when(F.col("alone"), F.col("proof")).otherwise(
            F.concat(F.array(step), "proof")
        )
        joined = nodes.withColumn("parent", self._run).join(
            parents, ["group", "parent"], "left"
        )
        return joined.select(*nodes.columns, "subroot", proof.alias("proof"))

    def with_proofs(self, leaves: DataFrame, root_proofs: DataFrame) -> DataFrame:
        """Add ``subroot`` and ``proof`` to rows of ``(group, position)``, given each root's ``(group, proof)``."""
        run_proofs = None
        for level in reversed(self._levels):
            root_runs = (
                level.rows.filter(F.col("last"))
                .withColumn("subroot", F.col("slots")[0])
                .join(root_proofs, "group")
            )
            if run_proofs is None:
                run_proofs = root_runs
                continue
            non_root_runs = self._below(
                run_proofs,
                level.rows.filter(~F.col("last")).withColumn("position", F.col("run")),
            )
            run_proofs = (
                non_root_runs.drop("position").unionByName(root_runs)
                if level.metrics["ended"]
                else non_root_runs
            )
        return self._below(run_proofs, leaves)


class Manifest:
    """Merkle trees built from the output of :func:`compute_leaves`. ``root`` is ``None`` for empty input.

    Each row is one leaf, regardless of text length. Null ids sort first within their group, and rows that
    share an id, including exact duplicates, are ordered by leaf hash. A group with a single leaf uses it
    as its subroot, and a single subroot is also the root.
    """

    def __init__(self, leaves: DataFrame, fan_out: int = FAN_OUT):
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2.")
        leaf_snapshot = snapshot(
            with_serial_id(leaves.select("group", "doc_id", "leaf"))
        )
        ranked_leaves, self._has_ties = rank_ids(
            leaf_snapshot.rows, "doc_id", "leaf", "serial"
        )
        self.leaves = snapshot(ranked_leaves.drop("serial")).rows
        discard(leaf_snapshot)
        self._forest = _MerkleForest(
            self.leaves.withColumnRenamed("leaf", "digest"), fan_out
        )

        ranked_subroots = row_number_by_range(
            self._forest.roots(), [], ["group"], "place"
        )
        subroots = snapshot(
            ranked_subroots.selectExpr(
                "group AS name", "'' AS group", "place - 1 AS position", "digest"
            )
        ).rows
        top_tree = _MerkleForest(subroots, fan_out)
        self.root: str | None = top_tree.roots().agg(F.max("digest")).first()[0]
        empty_root_proof = top_tree.roots().select(
            "group", F.array().cast(_PROOF_TYPE).alias("proof")
        )
        self._subroot_proofs = snapshot(
            top_tree.with_proofs(subroots, empty_root_proof).selectExpr(
                "name AS group", "proof"
            )
        )

    def _with_proofs(self, ranked_leaves: DataFrame) -> DataFrame:
        leaves_with_proofs = self._forest.with_proofs(
            ranked_leaves, self._subroot_proofs.rows
        )
        return leaves_with_proofs.withColumn("root", F.lit(self.root).cast("string"))

    def proofs(self) -> DataFrame:
        """Return ``(doc_id, leaf, subroot, root, proof)`` for each leaf.

        A proof has one step per level up to the root, holding the sibling digests ``before`` and ``after`` the path.
        """
        return self._with_proofs(self.leaves).select(*_PROOF_COLUMNS)

    def _recorded(self, leaves: DataFrame) -> DataFrame:
        """Look up the recorded ``leaf`` and ``position`` by group and id, keeping the input leaf as ``claimed``.

        If an id has several recorded leaves, prefer an exact hash match and fall back to the first.
        """
        if not self._has_ties:
            return leaves.withColumnRenamed("leaf", "claimed").join(
                self.leaves, ["group", "doc_id"], "left"
            )
        for match_col, key_cols in (
            ("equal", ["group", "doc_id", "leaf"]),
            ("first", ["group", "doc_id"]),
        ):
            join_key = F.struct(*key_cols).alias("key")
            first_match = F.min(F.struct("position", "leaf")).alias(match_col)
            leaves = leaves.select("*", join_key).join(
                snapshot(self.leaves.groupBy(join_key).agg(first_match)).rows,
                "key",
                "left",
            )
            leaves = leaves.drop("key")
        resolved_leaves = leaves.selectExpr(
            "group", "doc_id", "leaf AS claimed", "coalesce(equal, first) AS place"
        )
        return resolved_leaves.select("group", "doc_id", "claimed", "place.*")

    def verify(self, leaves: DataFrame) -> DataFrame:
        """Verify rows from :func:`compute_leaves` against the manifest.

        Each row gets the :meth:`proofs` columns for the leaf recorded under its group and id, plus
        ``folded_root`` (the root recomputed from the input leaf and that proof) and ``verified`` (whether it
        matches the manifest's root). Rows missing from the manifest fail verification and have nulls in
        all other columns except ``doc_id`` and ``root``.
        """
        leaves_with_proofs = self._with_proofs(
            self._recorded(leaves.select("group", "doc_id", "leaf"))
        )
        recomputed_roots = leaves_with_proofs.select(
            *_PROOF_COLUMNS,
            compute_root_from_proof("claimed", "proof").alias("folded_root"),
        )
        return recomputed_roots.withColumn(
            "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        )

    def differences(self, leaves: DataFrame) -> DataFrame:
        """Diff a full dataset from :func:`compute_leaves` against the manifest, returning ``(doc_id, change)``.

        Inclusion proofs authenticate the rows present but cannot detect missing or duplicated rows. ``change``
        is ``removed`` if recorded rows are missing, ``added`` if there are new rows or extra duplicates, and
        ``changed`` if both. Null ids are treated as one id. The result is empty if the roots match.
        """
        signed_inputs = ((leaves, 1), (self.leaves, -1))
        actual, expected = (
            df.select("group", "doc_id", "leaf", F.lit(sign).alias("step"))
            for df, sign in signed_inputs
        )
        count_diffs = (
            actual.union(expected)
            .groupBy("group", "doc_id", "leaf")
            .agg(F.sum("step").alias("surplus"))
        )
        change_type = (
            F.when(F.min("surplus") > 0, "added")
            .when(F.max("surplus") < 0, "removed")
            .otherwise("changed")
        )
        return (
            count_diffs.filter("surplus != 0")
            .groupBy("doc_id")
            .agg(change_type.alias("change"))
        )
