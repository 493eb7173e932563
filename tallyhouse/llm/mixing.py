"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents, ordered by epoch. A document's virtual finish time is
its queue's cumulative token count, including the document, divided by the source's weight. Queues
are merged by finish time and truncated at the budget. Every prefix of the mix therefore has the
target proportions, and an exhausted source's share is redistributed to the others by weight.

Documents are never split, so a long one at the head of a queue when the budget runs out would leave
its source well below target. To avoid this, a queue that has passed its target serves the rest of
the epoch shortest first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.columns import unique_column_name, quoted
from tallyhouse.llm.ordering import with_row_index, with_running_total
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.workspace import (
    Materializer,
    compact_if_small,
    materialize,
    scratch,
)


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan backed by three materialized tables.

    ``documents`` holds the input keyed by ``row``, ``sources`` holds each source's size and target,
    and ``turns`` has one row for each time a document is sampled. ``columns`` lists the input's
    column names.
    """

    documents: DataFrame
    sources: DataFrame
    turns: DataFrame
    columns: Sequence[str]

    def shares(self) -> DataFrame:
        """Return each input row once, with ``size``, ``source_size``, ``target`` and ``taken``.

        ``taken`` is the number of tokens sampled from the row. Existing columns with these names
        are overwritten.
        """
        sample_counts = self.turns.groupBy("row").count()
        with_counts = self.documents.join(sample_counts, "row", "left")
        joined = lookup_join(
            with_counts,
            self.sources,
            ["source"],
            nulls_equal=True,
            probe=self.documents,
        )
        sampled_tokens = col("size") * coalesce("count", lit(0))
        extra_cols = "size", "source_size", "target", "taken"
        return self._unpack(joined.withColumn("taken", sampled_tokens), extra_cols)

    def stream(self, numbered: bool = True) -> DataFrame:
        """Return rows in mix order, once for each time they are sampled.

        If ``numbered`` is true, add each row's ``epoch`` and starting ``token_offset``.
        """
        scheduled = self.documents.select("row", "document").join(self.turns, "row")
        extra_cols = ("epoch", "token_offset") if numbered else ()
        return self._unpack(scheduled.orderBy("token_offset"), extra_cols)

    def _unpack(self, df: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
        """Restore the input columns and add ``extra_cols``, overwriting any with the same name."""
        struct_col = unique_column_name(
            "_added", df.select("document.*").toDF(*self.columns)
        )
        unpacked = df.select("document.*", struct(*extra_cols)).toDF(
            *self.columns, struct_col
        )
        return unpacked.withColumns(
            {name: col(struct_col)[name] for name in extra_cols}
        ).drop(struct_col)


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    token_count: Column,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    source_col: str = "source",
    identity: Sequence[str] = ("doc_id",),
) -> MixPlan:
    """Plan a mix of at most ``budget`` tokens, defaulting to the input's total token count.

    ``weights`` has two columns: source and weight. ``token_count`` gives each document's size.
    Documents are never split or sampled more than ``max_epochs`` times. A source's shortfall from
    its target is less than the shortest remaining document in its last epoch. The shuffle order
    depends only on ``seed`` and the ``identity`` columns, so reruns are deterministic.

    Null is treated as a regular source. Sources without a positive, finite weight are excluded, and
    multiple weights for one source are summed. Null or negative sizes count as 0, and those
    documents are excluded. Duplicate rows are separate documents. Ties in finish time are broken by
    ascending source. Empty input gives an empty mix. Other columns are passed through, even if
    they have duplicate names.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1")
    packed = documents.select(
        col(quoted(source_col)).alias("source"),
        greatest(token_count.cast("long"), lit(0)).alias("size"),
        xxhash64(lit(seed), *map(quoted, identity)).alias("draw"),
        _pack_row(documents).alias("document"),
    )
    # A retried task may assign different row ids, so materialize them before any further shuffle.
    indexed = compact_if_small(packed).withColumn("row", monotonically_increasing_id())
    indexed = materialize(indexed, "mix-documents", keep_order=True)
    with scratch(documents.sparkSession, "mix") as store:
        sources = store(_aggregate_sources(indexed, weights))
        if budget is None:
            budget = sources.agg(F.sum("source_size")).first()[0] or 0
        sources = materialize(
            _with_token_targets(sources, budget, max_epochs), "mix-sources"
        )
        schedule = _build_schedule(
            _build_source_queues(indexed.drop("document"), sources, max_epochs, store),
            store,
        )
        within_budget = schedule.where(
            col("token_offset") + col("size") <= budget
        ).drop("size")
        return MixPlan(
            indexed, sources, materialize(within_budget, "mix-turns"), documents.columns
        )


def cycling_weights(
    documents: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources in sorted order, nulls last."""
    sources = documents.select(col(quoted(source_col)).alias("source")).distinct()
    store = partial(materialize, label="source-order")
    ranked = with_row_index(sources, [asc_nulls_last("source")], "place", store)
    weight = lit([float(weight) for weight in cycle])[
        (col("place") % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _pack_row(documents: DataFrame) -> Column:
    """Pack all columns into a struct, naming fields by position to avoid name collisions."""
    fields = [
        StructField(f"_{n}", field.dataType) for n, field in enumerate(documents.schema)
    ]
    return struct("*").cast(StructType(fields))


def _aggregate_sources(documents: DataFrame, weights: DataFrame) -> DataFrame:
    size_rows = documents.selectExpr("source", "size", "0D AS weight")
    valid_weights = weights.toDF("source", "weight").where(
        "weight > 0 AND weight < double('inf')"
    )
    weight_rows = valid_weights.selectExpr("source", "0L", "double(weight)")
    totals = F.sum("size").alias("source_size"), F.sum("weight").alias("weight")
    return size_rows.union(weight_rows).groupBy("source").agg(*totals)


def _build_source_queues(
    documents: DataFrame, sources: DataFrame, max_epochs: int, store: Materializer
) -> DataFrame:
    """Return one row per document and epoch, with its source's running token total (``queued``)."""
    exploded = documents.where("size > 0").withColumn(
        "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
    )
    shuffle_order = ["epoch", xxhash64("draw", "epoch"), "size", "row"]
    with_totals = with_running_total(
        exploded, shuffle_order, "size", "drawn", store, group="source"
    )
    active_sources = sources.where("weight > 0").select("source", "weight", "target")
    with_delays = lookup_join(
        with_totals, active_sources, ["source"], nulls_equal=True, probe=documents
    ).selectExpr(
        "row",
        "epoch",
        "size",
        "source",
        "weight",
        "drawn",
        "if(drawn > target, size, 0) AS delay",
    )
    queue_order = ["epoch", "delay", "drawn"]
    return with_running_total(
        with_delays, queue_order, "size", "queued", store, group="source"
    )


def _build_schedule(queues: DataFrame, store: Materializer) -> DataFrame:
    """Merge the queues by virtual finish time and compute each row's starting ``token_offset``."""
    finish_times = queues.selectExpr(
        "row", "epoch", "size", "source", "queued / weight AS finish"
    )
    merged = with_running_total(
        finish_times, ["finish", "source"], "size", "mixed", store
    )
    return merged.selectExpr("row", "epoch", "size", "mixed - size AS token_offset")


def _with_token_targets(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Add each source's token ``target``, allocating the budget by water-filling.

    Tokens per unit of weight are increased until unexhausted sources cover the remaining budget.
    """
    capacity = col("source_size") * max_epochs
    tokens_per_weight = 0.0
    prev_num_exhausted = None
    while True:
        is_exhausted = capacity <= col("weight") * tokens_per_weight
        num_exhausted, exhausted_tokens, remaining_weight = sources.agg(
            count_if(is_exhausted),
            F.sum(when(is_exhausted, capacity).otherwise(0)),
            F.sum(when(~is_exhausted, col("weight"))),
        ).first()
        if num_exhausted == prev_num_exhausted or not remaining_weight:
            return sources.withColumn(
                "target", least(col("weight") * tokens_per_weight, capacity)
            )
        prev_num_exhausted = num_exhausted
        tokens_per_weight = max(
            tokens_per_weight, (budget - exhausted_tokens) / remaining_weight
        )
