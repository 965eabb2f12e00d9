"""Set similarity self-join over shingle sets, using the token-group matrix (Li, Yu and Koudas, 2021).

1. Texts are partitioned into groups of bounded size by the minimum hash of their more frequent shingles, which
   similar texts usually share. A group's row in the matrix is the union of its members' shingles.
2. Two groups are a candidate pair if they share one of their members' rarest shingles (prefix filtering). Any two
   groups with a link between them must do so.
3. Each member of one group is a query against the other. Its overlap with the union is an upper bound on its
   similarity to every member, and the group is verified only for queries whose bound reaches the threshold.
4. Verifying a group emits link counts and one edge per linked text, never all pairs.

In a large cluster of near-duplicates (a *family*), every pair of groups would be a candidate. When only connected
components are needed, families are therefore detected first and assigned their own groups, which are compared only
with groups outside the family.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from carbonmix.functions.expressions import evaluate_once
from carbonmix.functions.salting import salted_join, collect_salt_bitmask
from carbonmix.llm import arrays
from carbonmix.llm.components import connected_components
from carbonmix.sources.files import Materialize

GROUP_SHINGLES = 1 << 17

# Each text counts as at least this many shingles, which also bounds the number of texts per group.
_LEAST_WEIGHT = 512
_CELLS_AT_ONCE = 1 << 21

_LINKS = "text_id long, doc_id long, reached long, n_links long"


class TokenGroupMatrix:
    """Finds links between similar texts.

    `texts` must have `text_id`, `doc_id`, `n_copies`, `n_shingles` and the `shared` shingles, sorted rarest first.
    For two linked texts, the first `n_as_larger` shingles of the larger must intersect the first `n_as_smaller` of
    the smaller. Each output row has a `text_id`, its `doc_id`, a connected document id (`reached`) and `n_links`.
    """

    def __init__(
        self,
        texts: DataFrame,
        threshold: Fraction,
        group_shingles: int,
        materialize: Materialize,
    ):
        self._threshold = threshold
        self._group_shingles = group_shingles
        self._keep = materialize
        # The rarest shingles are a near-duplicate's edits. Hashing them too would split a family into many tiny groups.
        frequent_shingles = F.slice("shared", col("n_as_larger"), size("shared"))
        hashed = texts.withColumns(
            {
                "min_hash": array_min(frequent_shingles),
                "max_hash": array_max(frequent_shingles),
            }
        )
        self.texts = materialize(
            hashed.withColumn("weight", greatest(size("shared"), lit(_LEAST_WEIGHT)))
        )

    def every_link(self) -> DataFrame:
        """Return links whose `n_links` sum, per text, to the total row count of the other texts it is linked to."""
        return self._links_among(self._places(self.texts, "min_hash"))

    def connecting_links(self) -> DataFrame:
        """Return enough links to preserve the connected components, with at least one per linked text."""
        families = self._families()
        family_texts = self.texts.join(
            families.select("text_id", col("reached").alias("family")), "text_id"
        )
        family_assignments = self._keep(
            self._places(family_texts, "family").filter("n_groups > 1")
        )
        other_assignments = self._places(
            self.texts.join(family_assignments, "text_id", "left_anti"), "min_hash"
        )
        return self._links_among(
            family_assignments.union(other_assignments)
        ).unionByName(families)

    def _families(self) -> DataFrame:
        """Link each text that has a hot hash key and a match in its own group to the minimum id of its family.

        Texts are grouped twice, by minimum and by maximum hash. The two groupings overlap, so intra-group links
        nearly always connect a whole family. The cross-group comparison finds any links they miss.
        """
        assignments = self._places(self.texts, "min_hash").union(
            self._places(self.texts, "max_hash")
        )
        groups = self._groups(self._keep(assignments.filter("n_groups > 1")))
        links = self._open(_build_intra_group_candidates(groups))
        parents = connected_components(
            links.select("doc_id", "reached"), self._keep
        ).withColumnRenamed("node", "doc_id")
        linked = links.groupBy("text_id", "doc_id").agg(
            F.max("n_links").alias("n_links")
        )
        labelled = linked.join(parents, "doc_id", "left").withColumn(
            "reached", coalesce("parent", "doc_id")
        )
        return self._keep(labelled.drop("parent"))

    def _places(self, texts: DataFrame, key: str) -> DataFrame:
        """Hash-partition the texts of each `key` into as many groups as their total weight requires.

        The `family` column is null unless `key` is "family".
        """
        n_groups = ceil(F.sum("weight") / self._group_shingles).alias("n_groups")
        group_counts = texts.groupBy(key).agg(n_groups, collect_salt_bitmask("text_id"))
        group = xxhash64(
            lit(key), key, pmod(xxhash64(lit(key), "text_id"), col("n_groups"))
        )
        family = col(key) if key == "family" else lit(None).cast("long")
        joined = salted_join(texts, "text_id", group_counts, [key], "inner")
        return joined.select(
            "text_id", "n_groups", group.alias("group"), family.alias("family")
        )

    def _groups(self, assignments: DataFrame) -> DataFrame:
        """Build one matrix row per group, including its members."""

        def union_of(lists: Column) -> Column:
            return array_distinct(flatten(lists))

        grouped = self.texts.join(assignments, "text_id").groupBy("group", "family")
        groups = grouped.agg(
            collect_list(
                struct("text_id", "doc_id", "n_copies", "n_shingles", "shared")
            ).alias("members"),
            F.min("n_shingles").alias("least_shingles"),
            union_of(collect_list(F.slice("shared", 1, "n_as_larger"))).alias(
                "rarest_as_larger"
            ),
            union_of(collect_list(F.slice("shared", 1, "n_as_smaller"))).alias(
                "rarest_as_smaller"
            ),
        )
        return groups.withColumn("shingle_union", union_of(col("members.shared")))

    def _links_among(self, assignments: DataFrame) -> DataFrame:
        groups = self._keep(self._groups(assignments))
        return self._open(
            _build_cross_group_candidates(groups, self._threshold).unionByName(
                _build_intra_group_candidates(groups)
            )
        )

    def _open(self, candidates: DataFrame) -> DataFrame:
        return self._keep(
            candidates.mapInArrow(
                partial(_verify_candidate_groups, threshold=self._threshold), _LINKS
            )
        )


def meetings(groups: DataFrame) -> DataFrame:
    """Return candidate group pairs (`asker`, `group`) that share a prefix shingle and are not in the same family.

    Shingles are joined to other families first and only then to their groups, so pairs within a family are never
    generated.
    """
    larger = groups.selectExpr(
        "group AS one", "family AS own_family", "explode(rarest_as_larger) AS shingle"
    )
    # Wrapping the family in a struct makes the join key null-safe, as mixed groups have a null family.
    smaller = groups.selectExpr(
        "group AS other",
        "struct(family) AS side",
        "explode(rarest_as_smaller) AS shingle",
    )
    family_matches = larger.join(smaller.drop("other").distinct(), "shingle").filter(
        "(own_family = side.family) IS NOT TRUE"
    )
    pairs = family_matches.join(smaller, ["shingle", "side"]).filter(
        col("one") != col("other")
    )
    return pairs.select(
        least("one", "other").alias("asker"), greatest("one", "other").alias("group")
    ).distinct()


def _build_intra_group_candidates(groups: DataFrame) -> DataFrame:
    """Return the `members` of each group to verify against itself. Null `queries` marks a self-comparison."""
    null_queries = lit(None).cast(groups.schema["members"].dataType).alias("queries")
    return groups.filter((size("members") > 1) & col("family").isNull()).select(
        "members", null_queries
    )


def _build_cross_group_candidates(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the `members` of each group to verify, paired with the `queries` from another group."""

    def is_candidate(query: Column) -> Column:
        def meets_threshold(overlap: Column) -> Column:
            min_union_size = query["n_shingles"] + greatest(
                col("least_shingles") - overlap, lit(0)
            )
            return (
                overlap * threshold.denominator >= min_union_size * threshold.numerator
            )

        return evaluate_once(
            size(array_intersect("shingle_union", query["shared"])).cast("long"),
            meets_threshold,
        )

    return (
        meetings(groups)
        .join(groups.select(col("group").alias("asker"), "members"), "asker")
        .join(groups.select("group", "shingle_union", "least_shingles"), "group")
        .select(
            "group", explode(array(F.filter("members", is_candidate))).alias("queries")
        )
        .filter(size("queries") > 0)
        .join(groups.select("group", "members"), "group")
        .select("members", "queries")
    )


class _GroupMembers:
    """The texts on one side of a group comparison, as NumPy arrays."""

    def __init__(self, members: pa.ListScalar):
        *numeric_fields, shared = members.values.flatten()
        self.text_id, self.doc_id, self.n_copies, self.n_shingles = (
            column.to_numpy() for column in numeric_fields
        )
        self.shingles = shared.flatten().to_numpy()
        self._owner = arrays.segment_ids(np.diff(shared.offsets.to_numpy()))

    def incidence(self, columns: np.ndarray) -> np.ndarray:
        """Return the binary text-by-shingle incidence matrix for the sorted shingles in `columns`."""
        column_indices = np.searchsorted(columns[:-1], self.shingles)
        present = columns[column_indices] == self.shingles
        matrix = np.zeros((len(self.text_id), len(columns)), np.float32)
        matrix[self._owner[present], column_indices[present]] = 1
        return matrix


def _verify_candidate_groups(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = [np.empty((4, 0), np.int64)]
        for member_list, query_list in zip(
            batch["members"], batch["queries"], strict=True
        ):
            members = _GroupMembers(member_list)
            links += _compute_links(
                _GroupMembers(query_list) if query_list.is_valid else members,
                members,
                threshold,
            )
        yield pa.record_batch(
            list(np.concatenate(links, axis=1)),
            ["text_id", "doc_id", "reached", "n_links"],
        )


def _compute_links(
    queries: _GroupMembers, members: _GroupMembers, threshold: Fraction
) -> list[np.ndarray]:
    """Return each linked text's minimum reachable id among these texts and its number of linked rows."""
    common_shingles = np.intersect1d(queries.shingles, members.shingles)
    overlap = np.zeros((len(queries.text_id), len(members.text_id)), np.int64)
    chunk_size = _CELLS_AT_ONCE // max(overlap.shape)
    for start in range(0, len(common_shingles), chunk_size):
        columns = common_shingles[start : start + chunk_size]
        overlap += (queries.incidence(columns) @ members.incidence(columns).T).astype(
            np.int64
        )
    union = queries.n_shingles[:, None] + members.n_shingles - overlap
    linked = overlap * threshold.denominator >= union * threshold.numerator
    is_same_text = queries.text_id[:, None] == members.text_id
    linked &= ~is_same_text

    query_labels, member_labels = _propagate_min_labels(
        linked | is_same_text, queries.doc_id, members.doc_id
    )
    sides = [
        np.stack(
            [queries.text_id, queries.doc_id, query_labels, linked @ members.n_copies]
        )
    ]
    if queries is not members:
        sides.append(
            np.stack(
                [
                    members.text_id,
                    members.doc_id,
                    member_labels,
                    queries.n_copies @ linked,
                ]
            )
        )
    return [side[:, side[-1] > 0] for side in sides]


def _propagate_min_labels(
    adjacency: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum label reachable from each row and each column of an adjacency matrix."""
    while True:
        rows = np.minimum(rows, np.where(adjacency, columns, rows[:, None]).min(axis=1))
        updated_columns = np.minimum(
            columns, np.where(adjacency, rows[:, None], columns).min(axis=0)
        )
        if (updated_columns == columns).all():
            return rows, columns
        columns = updated_columns
