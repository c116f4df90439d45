"""Mine message templates from logs and flag messages that match no known template.

Messages are first normalized to *shapes* by masking numbers and deduplicating lines. Token frequencies are then
counted by position across shapes of equal length, following Vaarandi, "A Data Clustering Algorithm for Mining
Patterns From Event Logs" (2003): a token much rarer at its position than the rest of its message is a variable.
Messages whose template has low support are flagged as unknown.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    median,
    posexplode,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from meterworks.operators.joins import lookup_join

WILDCARD = "<*>"


def with_shape(messages: DataFrame) -> DataFrame:
    """Add `shape`: the text with tokens containing digits masked and duplicate lines (e.g. in stack traces) removed."""
    masked = regexp_replace(
        coalesce("message_text", lit("")), r"(?<!\S)[^\s0-9]*+[0-9]\S*+", WILDCARD
    )
    lines = split(regexp_replace(masked, r"[^\S\n]++", " "), " ?\n ?")
    return messages.withColumn(
        "shape", trim(array_join(array_remove(array_distinct(lines), ""), " "))
    )


def learn_templates(messages: DataFrame, min_frequency_ratio: float = 0.2) -> DataFrame:
    """Return the `template` for each distinct `shape`, along with that template's message count.

    A token becomes a wildcard if its frequency at its position is below `min_frequency_ratio` times the median
    token frequency of its shape.
    """
    shapes = messages.groupBy("shape").agg(count("*").alias("messages"))
    token_key = ["length", "at", "word"]
    tokens = shapes.withColumn("words", split("shape", " ")).select(
        sha2("shape", 256).alias("shape_id"),
        "messages",
        size("words").alias("length"),
        "words",
    )
    tokens = tokens.select(
        "shape_id", "messages", "length", posexplode("words").alias("at", "word")
    )
    token_counts = tokens.groupBy(*token_key).agg(F.sum("messages").alias("votes"))
    shape_stats = (
        lookup_join(tokens, token_counts, token_key)
        .groupBy("shape_id", "messages")
        .agg(
            sort_array(collect_list(struct("at", "word", "votes"))).alias("words"),
            median(when(col("word") != WILDCARD, col("votes"))).alias("usual_votes"),
        )
    )

    def mask_rare_token(token: Column) -> Column:
        return when(
            token["votes"] >= min_frequency_ratio * col("usual_votes"), token["word"]
        ).otherwise(WILDCARD)

    templates = shape_stats.select(
        array_join("words.word", " ").alias("shape"),
        array_join(transform("words", mask_rare_token), " ").alias("template"),
        "messages",
    )
    support = templates.groupBy("template").agg(
        F.sum("messages").alias("template_messages")
    )
    return lookup_join(templates, support, ["template"]).drop("messages")


def match_templates(
    messages: DataFrame, templates: DataFrame, min_messages: int = 5
) -> DataFrame:
    """Replace `shape` with `template`, `template_messages` and `unknown`. Unseen shapes are also flagged unknown."""
    support = coalesce("template_messages", lit(0))
    return lookup_join(messages, templates, ["shape"], "left").select(
        *messages.drop("shape").columns,
        coalesce("template", "shape").alias("template"),
        support.alias("template_messages"),
        (support < min_messages).alias("unknown"),
    )
