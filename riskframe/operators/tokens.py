"""Bag-of-words features: build a vocabulary per text field and count its tokens in each row."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from riskframe.expressions import (
    ColumnNames,
    to_column,
    array_literal,
    map_literal,
    deduplicate_names,
    names,
    quote_identifier,
)
from riskframe.functions.text import tokenize
from riskframe.operators.joins import lookup_join
from riskframe.operators.series import SeriesWindow
from riskframe.workspace import materialize

MIN_TOKEN_ROWS = 1000
# Vocabularies up to this size are inlined in the plan as a hash set; larger ones are joined.
MAX_INLINE_TOKENS = 20_000


def tokenize_fields(df: DataFrame, fields: ColumnNames) -> DataFrame:
    """Replace each text field with its token array. All functions in this module accept either form."""
    text_fields = [
        field
        for field in names(fields)
        if not isinstance(df.schema[field].dataType, ArrayType)
    ]
    return df.withColumns({field: tokenize(field) for field in text_fields})


def build_vocabulary(
    df: DataFrame, fields: ColumnNames, min_rows: int = MIN_TOKEN_ROWS
) -> DataFrame:
    """Return ``field_name``, ``token``, ``n_rows``, ``n_uses`` and ``vocabulary_no`` for each token of each field.

    A field's vocabulary contains the tokens that occur in at least ``min_rows`` rows, indexed from 0 in
    lexicographic order. ``vocabulary_no`` is null for rarer tokens.
    """
    counts_df = (
        tokenize_fields(_unpivot_fields(df, names(fields)), "content")
        .selectExpr(
            "field_name", "content AS tokens", "array_distinct(content) AS once"
        )
        # Get both counts from one explode: the array starts with the distinct tokens and ends with all occurrences.
        .withColumn(
            "both",
            F.expr("if(size(once) = size(tokens), tokens, concat(once, tokens))"),
        )
        .selectExpr(
            "field_name",
            "size(once) AS n_once",
            "size(both) - size(tokens) AS first_use",
            "both",
        )
        .selectExpr(
            "field_name",
            "n_once",
            "first_use",
            "posexplode_outer(both) AS (place, token)",
        )
        .filter("token IS NOT NULL")
        .groupBy("field_name", "token")
        .agg(
            F.expr("count_if(place < n_once) AS n_rows"),
            F.expr("count_if(place >= first_use) AS n_uses"),
        )
    )
    counts_df = materialize(counts_df, "tokens")
    is_frequent = F.col("n_rows") >= min_rows
    frequent_df = SeriesWindow(
        counts_df.filter(is_frequent), "field_name", "token"
    ).numbered("vocabulary_no")
    frequent_df = frequent_df.withColumn(
        "vocabulary_no", F.expr("int(vocabulary_no - 1)")
    )
    return frequent_df.unionByName(
        counts_df.filter(~is_frequent), allowMissingColumns=True
    )


def count_tokens(
    df: DataFrame, vocabulary_df: DataFrame, fields: ColumnNames, row_key: str
) -> DataFrame:
    """Replace each text field with a map from its vocabulary tokens to their counts, sorted by token.

    The map is null for null text. ``row_key`` must be a unique, non-null column. No shuffle is needed unless the
    vocabulary is too large to inline in the plan.
    """
    fields = names(fields)
    vocab_tokens_df = vocabulary_df.filter("vocabulary_no IS NOT NULL").select(
        "field_name", "token"
    )
    if vocab_tokens_df.count() > MAX_INLINE_TOKENS:
        return _count_by_join(df, vocab_tokens_df, fields, row_key)
    vocab_rows = vocab_tokens_df.collect()
    predicates = {
        field: _token_filter_sql(
            [row.token for row in vocab_rows if row.field_name == field]
        )
        for field in fields
    }
    filtered_tokens = {
        field: F.expr(
            f"filter({quote_identifier(field)}, token -> {predicates[field]})"
        )
        for field in fields
    }
    return _to_count_maps(
        tokenize_fields(df, fields).withColumns(filtered_tokens), fields
    )


def token_lists(
    counts_df: DataFrame, fields: ColumnNames, keep: ColumnNames
) -> DataFrame:
    """Unpivot ``count_tokens`` output into ``tokens`` and ``token_counts`` arrays per input row and ``field_name``."""
    keep = names(keep)
    return _unpivot_fields(counts_df, names(fields), keep).selectExpr(
        *map(quote_identifier, keep),
        "field_name",
        "map_keys(content) AS tokens",
        "map_values(content) AS token_counts",
    )


def token_columns(
    vocabulary_df: DataFrame, fields: ColumnNames
) -> dict[str, dict[str, str]]:
    """Map each field's vocabulary tokens to their ``<field>__<token>`` column names."""
    vocab_rows = (
        vocabulary_df.filter("vocabulary_no IS NOT NULL")
        .select("field_name", "token")
        .collect()
    )
    column_mapping = {}
    for field in names(fields):
        tokens = sorted(row.token for row in vocab_rows if row.field_name == field)
        column_mapping[field] = dict(
            zip(
                tokens,
                deduplicate_names(f"{field}__{token}" for token in tokens),
                strict=True,
            )
        )
    return column_mapping


def count_vectors(
    df: DataFrame,
    column_mapping: Mapping[str, Mapping[str, str]],
    total: str | None = None,
) -> DataFrame:
    """Replace each field with a sparse vector of token counts, whose storage does not grow with the vocabulary.

    Store and shuffle this form, and call ``expand_token_counts`` last. Fields without a vocabulary are dropped.
    """
    vector_fields = [field for field in column_mapping if column_mapping[field]]
    for field in vector_fields:
        if not isinstance(df.schema[field].dataType, VectorUDT):
            vectorized_df = _with_count_vector(
                df, field, column_mapping[field], "__counts"
            )
            df = vectorized_df.withColumn(
                field, F.when(to_column(field).isNotNull(), F.col("__counts"))
            ).drop("__counts")
    if total:
        subtotals = [
            F.aggregate(
                F.unwrap_udt(to_column(field))["values"],
                F.lit(0.0),
                lambda acc, x: acc + x,
            )
            for field in vector_fields
        ]
        df = df.withColumn(
            total,
            sum(
                (F.coalesce(subtotal.cast("int"), F.lit(0)) for subtotal in subtotals),
                F.lit(0),
            ),
        )
    return df.drop(*[field for field in column_mapping if not column_mapping[field]])


def expand_token_counts(
    df: DataFrame,
    column_mapping: Mapping[str, Mapping[str, str]],
    total: str | None = None,
) -> DataFrame:
    """Replace each text field with the count columns defined by ``token_columns``. Counts are null for null text.

    ``total`` names an extra column for the sum of a row's counts. The result has one column per vocabulary token;
    if that is too wide, build the vocabulary with a higher ``min_rows`` or use the maps from ``count_tokens``.
    """
    if total:
        df = count_vectors(df, column_mapping, total)
    passthrough_cols = [
        quote_identifier(name)
        for name in df.columns
        if name not in column_mapping and name != total
    ]
    vector_cols = {
        field: f"__counts_{i}"
        for i, field in enumerate(column_mapping)
        if column_mapping[field]
    }
    for field, vector_col in vector_cols.items():
        df = _with_count_vector(df, field, column_mapping[field], vector_col)
    # Reference each vector only once. Otherwise Spark makes an extra copy of the whole wide row to hold it.
    dense_arrays = {
        vector_col: F.when(
            to_column(field).isNotNull(),
            vector_to_array(F.col(vector_col)).cast("array<int>"),
        )
        for field, vector_col in vector_cols.items()
    }
    count_exprs = [
        f"get({vector_col}, {i}) AS {quote_identifier(name)}"
        for field, vector_col in vector_cols.items()
        for i, name in enumerate(column_mapping[field].values())
    ]
    return df.withColumns(dense_arrays).selectExpr(
        *passthrough_cols, *count_exprs, *([quote_identifier(total)] if total else [])
    )


def _with_count_vector(
    df: DataFrame, field: str, vocabulary: Iterable[str], name: str
) -> DataFrame:
    """Add a field's token counts as a sparse vector. Null text gives a zero vector; vector input is copied as is."""
    if isinstance(df.schema[field].dataType, VectorUDT):
        return df.withColumn(name, to_column(field))
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(vocabulary), "__tokens", name
    )
    tokenized_df = tokenize_fields(
        df.withColumn("__tokens", to_column(field)), "__tokens"
    )
    return vectorizer.transform(
        tokenized_df.withColumn("__tokens", F.coalesce("__tokens", F.array()))
    ).drop("__tokens")


def _token_filter_sql(tokens: Sequence[str]) -> str:
    """Build a SQL ``IN`` predicate. Tokens contain only letters, numbers and underscores, so they need no escaping."""
    return "token IN ('" + "', '".join(tokens) + "')" if tokens else "false"


def _unpivot_fields(
    df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    content_by_field = F.map_from_arrays(
        array_literal(fields, "array<string>"), F.array(*map(to_column, fields))
    )
    return df.select(
        *map(quote_identifier, keep),
        F.explode_outer(content_by_field).alias("field_name", "content"),
    )


def _to_count_maps(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Convert token arrays to count maps by sorting and run-length encoding them."""
    run_end_cols = {field: f"__run_ends_{i}" for i, field in enumerate(fields)}
    run_ends, count_maps = {}, {}
    for field, run_end_col in run_end_cols.items():
        tokens = quote_identifier(field)
        end_or_zero = f"transform({tokens}, (token, i) -> if(token <=> get({tokens}, i + 1), 0, i + 1))"
        run_ends[run_end_col] = F.expr(f"array_remove({end_or_zero}, 0)")
        runs = f"transform({run_end_col}, (n, i) -> struct({tokens}[n - 1], n - coalesce(get({run_end_col}, i - 1), 0)))"
        count_maps[field] = F.expr(f"map_from_entries({runs})")
    sorted_tokens_df = df.withColumns(
        {field: F.sort_array(to_column(field)) for field in fields}
    )
    return (
        sorted_tokens_df.withColumns(run_ends)
        .withColumns(count_maps)
        .drop(*run_end_cols.values())
    )


def _count_by_join(
    df: DataFrame, vocab_tokens_df: DataFrame, fields: Sequence[str], row_key: str
) -> DataFrame:
    count_maps_df = _to_count_maps(
        _unpivot_fields(df, fields, [row_key]).withColumn(
            "content", tokenize("content")
        ),
        ["content"],
    )
    counts_df = count_maps_df.select(
        quote_identifier(row_key),
        "field_name",
        F.explode_outer("content").alias("token", "n"),
    )
    vocab_counts_df = lookup_join(
        materialize(counts_df, "token-uses"),
        vocab_tokens_df,
        ["field_name", "token"],
        row_key,
        "left_semi",
    )
    agg_exprs, replacements = [], {}
    for i, field in enumerate(fields):
        # Each group holds one row's tokens, so the collected list is no larger than that row's source text.
        entries = F.collect_list(
            F.when(F.col("field_name") == field, F.struct("token", "n"))
        )
        agg_exprs.append(
            F.map_from_entries(F.sort_array(entries)).alias(f"__tally_{i}")
        )
        count_map = F.coalesce(f"__tally_{i}", map_literal({}, "int"))
        replacements[field] = F.when(to_column(field).isNotNull(), count_map)
    joined_df = df.join(
        vocab_counts_df.groupBy(quote_identifier(row_key)).agg(*agg_exprs),
        row_key,
        "left",
    )
    return joined_df.withColumns(replacements).selectExpr(
        *map(quote_identifier, df.columns)
    )
