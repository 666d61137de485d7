"""Mix data sources according to target weights, using only Spark SQL.

Each source's documents are ordered pseudo-randomly by hash. The mix samples as many full epochs as
fit in the source's budget, then whole documents in that order, and finally truncates the next
document to meet the budget exactly.

Only keys and sizes are sorted, and large sources are range-partitioned and summed across tasks.
This yields one cutoff per source, which determines the token allocation of every document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    regexp_count,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from chartfold.llm.tasks import checkpoint_and_free_shuffles, unpack_row, pack_row
from chartfold.operators.keys import null_safe_join
from chartfold.operators.ordering import OrderedGroups, following, preceding

ALLOCATION_COLUMNS = ("size", "source_size", "target", "taken")

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(f"[^{_WHITESPACE_CHARS}]+")).cast(
        "long"
    )


def truncate_to_words(text: Column | str, max_words: Column) -> Column:
    """Truncate the text after ``max_words`` words, preserving its whitespace."""
    words = split(text, f"(?<![{_WHITESPACE_CHARS}])(?!^)(?=[{_WHITESPACE_CHARS}])")
    return array_join(F.slice(words, 1, max_words.cast("int")), "")


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float], source: str = "source"
) -> DataFrame:
    """Return ``(source, weight)``, assigned round-robin in code point order with nulls last."""
    sources = docs.select(col(source).alias("source")).distinct()
    ordered = _order_globally(
        sources.withColumn("is_null", isnull("source")), "is_null", "source"
    )
    ranked = ordered.with_running(place=preceding(F.sum, lit(1))).rows
    weight = lit([float(weight) for weight in weights])[
        (col("place") % len(weights)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def allocate_token_budget(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add or replace ``size``, ``source_size``, ``target`` and ``taken`` on every row.

    ``size`` is a document's token count, e.g. from ``word_count``; null is treated as 0. The budget
    is the fraction ``share`` of all tokens, split according to ``weights``, which has one
    ``(source, weight)`` row per source. Each target is capped at ``max_epochs`` times the source's
    size, and the excess is redistributed by weight. ``taken`` is the number of tokens allocated to
    a document, including repeats, and sums to the source's rounded target.

    Null is a valid source and key. Sources without a positive weight get no tokens. Rows with the
    same source, key and size get the same allocation; if the cutoff falls on them, the source
    undershoots its target by less than one token per row.
    """
    if share < 0 or max_epochs < 0:
        raise ValueError("share and max_epochs must not be negative")
    sized_docs = docs.select(
        pack_row(docs),
        col(source).alias("source"),
        xxhash64(col(key).cast("string"), lit(seed)).alias("draw"),
        coalesce(size, lit(0)).cast("long").alias("size"),
    )
    doc_groups = checkpoint_and_free_shuffles(
        sized_docs.groupBy("source", "draw", "size").agg(count("*").alias("copies"))
    )
    cutoffs = checkpoint_and_free_shuffles(
        _compute_epoch_cutoffs(
            doc_groups, _compute_source_targets(doc_groups, weights, share, max_epochs)
        )
    )

    sort_key = struct("draw", "size")
    cutoff = col("cut")
    last_epoch_tokens = when(sort_key < cutoff, col("size")).when(
        sort_key == cutoff, col("cut_tokens")
    )
    allocated_tokens = col("epochs") * col("size") + last_epoch_tokens.otherwise(0)
    return unpack_row(
        null_safe_join(sized_docs, cutoffs, ["source"]).withColumn(
            "taken", allocated_tokens
        ),
        *ALLOCATION_COLUMNS,
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    epoch: str | None = "epoch",
    **budget_options,
) -> DataFrame:
    """Build the mixed dataset, budgeted in words, with one row per sampled copy of a document.

    ``budget_options`` are passed to ``allocate_token_budget``. The document at a source's cutoff is
    truncated in the last epoch, and documents without words are never sampled. If ``epoch`` is set,
    that column is added or replaced with the zero-based epoch index. Other columns are unchanged.
    """
    column_mapping = {"doc_id": key, "source": source}
    packed = docs.select(
        pack_row(docs), *(col(old).alias(new) for new, old in column_mapping.items())
    )
    text_col = col("row")[text]
    allocations = allocate_token_budget(
        packed, weights, word_count(text_col), **budget_options
    )

    epoch_slots = expr(
        "array_repeat(0, CAST((taken + size - 1) DIV greatest(size, 1) AS INT))"
    )
    exploded = allocations.select("*", posexplode(epoch_slots).alias("turn", "unused"))
    remaining_words = col("taken") - col("turn") * col("size")
    sampled_text = when(
        remaining_words < col("size"), truncate_to_words(text_col, remaining_words)
    ).otherwise(text_col)
    row = col("row").withField(text, sampled_text)
    return unpack_row(
        exploded.withColumn("row", row.withField(epoch, col("turn")) if epoch else row)
    )


def _order_globally(df: DataFrame, *order_cols: str) -> OrderedGroups:
    return OrderedGroups.of(
        df.withColumn("everything", lit(0)), ["everything"], order_cols
    )


def _compute_source_targets(
    doc_groups: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return ``(source, source_size, target)``, computed by weighted water-filling.

    Sources saturate in order of capacity / weight. Assuming any source is the first unsaturated one
    gives a lower bound on the level (tokens per unit of weight), so the maximum is the true level.
    """
    sizes = doc_groups.groupBy("source").agg(expr("sum(size * copies) AS source_size"))
    sources = null_safe_join(
        sizes, weights.select("source", "weight"), ["source"], "left"
    ).select(
        "source",
        "source_size",
        greatest(col("weight").cast("double"), lit(0.0)).alias("weight"),
        (col("source_size") * max_epochs).alias("room"),
    )
    by_saturation = _order_globally(
        sources.withColumn("full_at", try_divide("room", "weight")), "full_at", "source"
    )
    usable_capacity = when(col("weight") > 0, col("room"))
    running_totals = by_saturation.with_running(
        full=preceding(F.sum, usable_capacity), open=following(F.sum, "weight")
    )

    (total_tokens,) = by_saturation.rows.agg(F.sum("source_size")).first()
    candidate_level = try_divide(
        share * (total_tokens or 0) - col("full"), col("weight") + col("open")
    )
    (level,) = (
        running_totals.rows.filter("weight > 0").agg(F.max(candidate_level)).first()
    )
    target = least(col("room").cast("double"), col("weight") * (level or 0.0))
    return by_saturation.rows.select("source", "source_size", target.alias("target"))


def _compute_epoch_cutoffs(doc_groups: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's full ``epochs``, last-epoch cutoff (``cut``) and tokens taken there."""
    budgets = targets.selectExpr(
        "*",
        "CAST(round(target) AS BIGINT) DIV greatest(source_size, 1) AS epochs",
        "CAST(round(target) AS BIGINT) % greatest(source_size, 1) AS rest",
    )
    ordered = OrderedGroups.of(doc_groups, ["source"], ["draw", "size"])
    running_totals = ordered.with_running(
        before=preceding(F.sum, expr("size * copies"))
    ).rows
    cutoffs = (
        null_safe_join(running_totals, budgets.select("source", "rest"), ["source"])
        .filter("before <= rest AND rest < before + size * copies")
        .selectExpr(
            "source",
            "struct(draw, size) AS cut",
            "(rest - before) DIV copies AS cut_tokens",
        )
    )
    return null_safe_join(budgets, cutoffs, ["source"], "left")
