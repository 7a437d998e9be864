"""Pseudonymize personal data (PII) with keyed surrogates, using only Spark SQL functions.

Names, dates of birth, street, email and network addresses, phone, card, account and social
security numbers, and credentials each get a format-preserving surrogate from `entities`. Each
entity maps to one surrogate across the corpus, regardless of formatting, and no two entities share
one. Only documents that contain a mention are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from backthen.functions.columns import quote, union_all
from backthen.llm import entities
from backthen.llm.runtime import Workspace, clean_text, workspace
from backthen.operators.skew import salted_join
from backthen.stores.scratch import materialize

MAX_ATTEMPTS = 16


def replace_personal_data(
    docs: DataFrame, key: str, text: str = "text", count: str | None = None
) -> DataFrame:
    """Replace PII throughout each text with surrogates. Deterministic for a given key and corpus.

    If set, `count` names a column to add or overwrite with the number of replaced mentions. Null
    and empty texts, texts without a mention and all other columns are unchanged. Duplicate rows
    are preserved, and empty input produces empty output.

    The intermediate tables contain real values alongside their surrogates. They are deleted before
    the call returns, even on failure, leaving only the rewritten documents in the shared folder.
    """
    docs = docs.withColumn(count, lit(0).cast("long")) if count else docs
    may_contain_pii = clean_text(text).rlike(entities.MENTION_PATTERN)
    with workspace(docs.sparkSession) as ws:
        rewritten = materialize(
            _replace_mentions(docs.filter(may_contain_pii), key, text, count, ws),
            "texts",
        )
    return docs.filter(~may_contain_pii).union(rewritten)


def build_surrogate_table(
    entities_df: DataFrame, key: str, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return `(kind, value, surrogate, formatted)` for each distinct `(kind, value)`.

    A candidate surrogate collides if it equals a real value in the corpus or is already assigned.
    If several entities generate the same candidate in one attempt, the smallest value gets it and
    the others retry. An entity still unassigned after `max_attempts`, because its format's values
    are exhausted, falls back to a keyed hash placeholder with `formatted` set to false. Kinds in
    `entities.PERMUTED_KINDS` may use real values as surrogates.

    This table can reverse the pseudonymization, so treat it as being as sensitive as the input.
    """
    with workspace(entities_df.sparkSession) as ws:
        return materialize(
            _assign_surrogates(entities_df, key, max_attempts, ws), "surrogates"
        )


def _replace_mentions(
    docs: DataFrame, key: str, text: str, count: str | None, ws: Workspace
) -> DataFrame:
    split_docs = ws.table(_split_at_mentions(docs, text), "found")
    mentions = ws.table(_explode_mentions(split_docs), "mentions")
    lookup_df = _assign_surrogates(
        mentions.select("entity.*").filter("kind IS NOT NULL"), key, MAX_ATTEMPTS, ws
    )
    lookup_df = lookup_df.select(
        struct("kind", "value").alias("entity"), "surrogate", "formatted"
    )

    mention = col("mention")
    surrogate = col("surrogate")
    formatted_surrogate = entities.format_like_mention(
        col("entity.kind"), mention, surrogate
    )
    replacement = when(col("formatted"), formatted_surrogate).otherwise(
        coalesce(surrogate, mention)
    )
    replacements = (
        salted_join(mentions, lookup_df, "entity", spread_by="row_number", how="left")
        .withColumn("replacement", replacement)
        .groupBy("row_number")
        .agg(
            sort_array(collect_list(struct("position", "replacement"))).alias("new"),
            F.count("surrogate").alias("n_replaced"),
        )
    )
    segments = zip_with(
        "gaps", "new.replacement", lambda gap, repl: concat_ws("", gap, repl)
    )
    row = col("row").withField(quote(text), array_join(segments, ""))
    row = row.withField(quote(count), col("n_replaced")) if count else row
    return (
        split_docs.join(replacements, "row_number")
        .select(row.alias("row"))
        .select("row.*")
    )


def _assign_surrogates(
    entities_df: DataFrame, key: str, max_attempts: int, ws: Workspace
) -> DataFrame:
    pending = ws.table(entities_df.select("kind", "value").distinct(), "entities")
    kind, value = col("kind"), col("value")
    real_values = pending.filter(~kind.isin(*entities.PERMUTED_KINDS)).toDF(
        "kind", "surrogate"
    )
    n_pending, assigned_dfs = pending.count(), []
    for attempt in range(max_attempts):
        reserved = union_all(
            [real_values, *(df.select("kind", "surrogate") for df in assigned_dfs)]
        )
        new_assignments = (
            pending.withColumn(
                "surrogate", entities.generate_surrogate(kind, value, key, attempt)
            )
            .groupBy("kind", "surrogate")
            .agg(F.min("value").alias("value"))
            .join(reserved, ["kind", "surrogate"], "left_anti")
            .select("kind", "value", "surrogate", lit(True).alias("formatted"))
        )
        assigned_dfs.append(ws.table(new_assignments, "surrogates"))
        n_pending -= assigned_dfs[-1].count()
        if not n_pending:
            return union_all(assigned_dfs)
        pending = ws.table(
            pending.join(assigned_dfs[-1], ["kind", "value"], "left_anti"), "entities"
        )
    placeholders = pending.withColumns(
        {
            "surrogate": entities.hashed_placeholder(kind, value, key),
            "formatted": lit(False),
        }
    )
    return union_all([*assigned_dfs, placeholders])


def _split_at_mentions(docs: DataFrame, text: str) -> DataFrame:
    """Split each text into mentions and the gaps around them, keeping other columns in `row`."""
    row_without_text = struct("*").withField(quote(text), lit(""))
    df = docs.select(row_without_text.alias("row"), clean_text(text).alias("text"))
    df = df.withColumn("pattern", entities.build_mention_pattern(col("text")))
    return df.select(
        monotonically_increasing_id().alias("row_number"),
        "row",
        split("text", col("pattern")).alias("gaps"),
        regexp_extract_all("text", col("pattern"), 0).alias("mentions"),
        regexp_extract_all("text", col("pattern"), 1).alias("assigned"),
    )


def _explode_mentions(split_docs: DataFrame) -> DataFrame:
    exploded = split_docs.select(
        "row_number",
        posexplode(arrays_zip("mentions", "assigned")).alias("position", "match"),
    )
    mention = col("match.mentions")
    classified = exploded.withColumn(
        "kind", entities.classify_mention(mention, col("match.assigned") != "")
    )
    entity = struct(
        "kind", entities.normalize_mention(col("kind"), mention).alias("value")
    )
    return classified.select(
        "row_number", "position", mention.alias("mention"), entity.alias("entity")
    )
