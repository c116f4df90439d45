"""Server reports derived from detail lines: ownership history, active server counts and linked accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lead,
    lit,
    struct,
    trunc,
    unix_micros,
)

from meterworks.operators.components import connected_components
from meterworks.operators.identifiers import (
    DETAIL_LINE_KEY,
    SERVER,
    get_identifier_values,
)
from meterworks.operators.joins import lookup_join
from meterworks.session import materialize

# 2^14 registers give a standard error of 0.8% in 8 kB per sketch.
_SKETCH_BITS = 14


def _get_line_servers(identifiers: DataFrame) -> DataFrame:
    return get_identifier_values(identifiers, SERVER, "server").distinct()


def build_ownership_history(detail: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each server's billed account; `valid_to` is the next interval's first day.

    The daily owner is the account with the latest start that day, with ties broken by lowest account code. Charges
    are pre-aggregated, so the window functions process only one row per server and day.
    """
    latest_first = -unix_micros(col("start_date").cast("timestamp"))
    owner_candidates = (
        detail.dropna(subset=["account_code", "start_date"])
        .groupBy(*DETAIL_LINE_KEY, col("start_date").cast("date").alias("day"))
        .agg(F.min(struct(latest_first, "account_code")).alias("claim"))
    )
    daily_owners = (
        lookup_join(owner_candidates, _get_line_servers(identifiers), DETAIL_LINE_KEY)
        .groupBy("server", "day")
        .agg(F.min("claim")["account_code"].alias("account_code"))
    )
    server_window = Window.partitionBy("server").orderBy("day")
    intervals = (
        daily_owners.withColumn(
            "handover", col("account_code") != lag("account_code").over(server_window)
        )
        .withColumn("spell", count_if("handover").over(server_window))
        .groupBy("server", "spell", "account_code")
        .agg(F.min("day").alias("valid_from"), count("*").alias("days_seen"))
    )
    valid_to = lead("valid_from").over(Window.partitionBy("server").orderBy("spell"))
    return intervals.select(
        "server", "valid_from", "account_code", valid_to.alias("valid_to"), "days_seen"
    )


def get_billed_server_days(detail: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Return (`server`, `day`) pairs for each line's servers and billed days. The result may contain duplicates."""
    line_days = (
        detail.select(*DETAIL_LINE_KEY, col("start_date").cast("date").alias("day"))
        .dropna(subset="day")
        .distinct()
    )
    return lookup_join(
        _get_line_servers(identifiers), line_days, DETAIL_LINE_KEY
    ).select("server", "day")


def estimate_active_servers(detail: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Estimate distinct billed servers per day, per month and overall by merging daily HyperLogLog sketches."""
    sketch = hll_sketch_agg("server", _SKETCH_BITS).alias("sketch")
    daily_sketches = (
        get_billed_server_days(detail, identifiers).groupBy("day").agg(sketch)
    )
    levels = {
        "day": col("day"),
        "month": trunc("day", "month"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(name).alias("level"), start.alias("period_start"))
        for name, start in levels.items()
    ]
    return (
        daily_sketches.select("sketch", inline(array(*periods)))
        .groupBy("level", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("server_estimate"))
    )


def _build_account_edges(detail: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Build edges connecting all accounts that share a server, without generating every pair.

    Each line's accounts link to its minimum account code, which represents the line. The representatives of a
    server's lines then link to the minimum account code among them.
    """
    line_accounts = detail.dropna(subset="account_code").select(
        *DETAIL_LINE_KEY, "account_code"
    )
    representatives = line_accounts.groupBy(*DETAIL_LINE_KEY).agg(
        F.min("account_code").alias("account_code"),
        (F.min("account_code") < F.max("account_code")).alias("shared"),
    )
    server_lines = materialize(
        lookup_join(
            get_identifier_values(identifiers, SERVER, "server"),
            representatives,
            DETAIL_LINE_KEY,
        )
    )

    server_accounts = server_lines.select("server", "account_code").distinct()
    min_accounts = server_accounts.groupBy("server").agg(
        F.min("account_code").alias("linked_to")
    )
    shared_lines = (
        server_lines.filter("shared")
        .select(*DETAIL_LINE_KEY, col("account_code").alias("linked_to"))
        .distinct()
    )
    server_edges = lookup_join(server_accounts, min_accounts, ["server"]).select(
        "account_code", "linked_to"
    )
    line_edges = lookup_join(line_accounts, shared_lines, DETAIL_LINE_KEY).select(
        "account_code", "linked_to"
    )
    return server_edges.unionByName(line_edges)


def group_linked_accounts(detail: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Assign every account to a connected component of accounts linked by shared or transferred servers."""
    components = connected_components(
        _build_account_edges(detail, identifiers), "account_code", "linked_to"
    )
    members = components.select(col("node").alias("account_code"), "component")
    member_counts = members.groupBy(col("component").alias("group_code")).agg(
        count("*").alias("others")
    )
    accounts = detail.select("account_code").dropna().distinct()
    account_groups = accounts.join(members, "account_code", "left").select(
        "account_code", coalesce("component", "account_code").alias("group_code")
    )
    group_size = coalesce("others", lit(0)) + 1
    groups_with_counts = lookup_join(
        account_groups, member_counts, ["group_code"], "left"
    )
    return groups_with_counts.select(
        "account_code", "group_code", group_size.alias("group_size")
    )
