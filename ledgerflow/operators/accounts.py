"""Account classification, manual line overrides and the parent-hierarchy rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.classify import BS_TYPES, PL_TYPES, bs_line_key, pl_line_key, statement_line_key
from ledgerflow.session import cut_lineage

CLASSIFIED_COLUMNS = ("tenant_id", "account_number", "account_type", "account_name", "line_key")


def classify_pl(coa: DataFrame) -> DataFrame:
    """Income-statement line of every Revenue, Expense or Other account."""
    return (
        coa.filter(F.col("account_type").isin(*PL_TYPES))
        .withColumn("line_key", pl_line_key("account_type", "account_name"))
        .select(*CLASSIFIED_COLUMNS)
    )


def classify_bs(coa: DataFrame) -> DataFrame:
    """Balance-sheet line of every Asset, Liability or Equity account."""
    return (
        coa.filter(F.col("account_type").isin(*BS_TYPES))
        .withColumn("line_key", bs_line_key("account_type", "account_name"))
        .select(*CLASSIFIED_COLUMNS)
    )


def apply_line_overrides(coa: DataFrame, overrides: DataFrame) -> DataFrame:
    """Statement line per account: a manual override when one exists, else the keyword rules.

    ``overrides`` has (tenant_id, account_number, line_key); several rows for
    one account resolve to the greatest line_key, and overrides for accounts
    missing from the chart are ignored (left join from the chart).
    """
    chosen = overrides.groupBy("tenant_id", "account_number").agg(F.max("line_key").alias("_override"))
    return (
        coa.join(chosen, ["tenant_id", "account_number"], "left")
        .select(
            "tenant_id",
            "account_number",
            F.coalesce(F.col("_override"), statement_line_key("account_type", "account_name")).alias("line_key"),
            F.col("_override").isNotNull().alias("is_override"),
        )
    )


def without_cycles(coa: DataFrame) -> DataFrame:
    """``coa`` with one parent removed from every cycle: that of its smallest account number, which becomes a root."""
    # All ancestors of an account on a cycle lie on that cycle.
    cyclic = _all_paths(coa).groupBy("tenant_id", "account_number").agg(
        F.min("ancestor").alias("_least"), F.max(F.col("ancestor") == F.col("account_number")).alias("_cyclic"))
    roots = cyclic.filter("_cyclic and _least = account_number").select("tenant_id", "account_number", "_cyclic")
    return coa.join(roots, ["tenant_id", "account_number"], "left").withColumn(
        "parent_account", F.when(F.col("_cyclic").isNull(), F.col("parent_account"))).drop("_cyclic")


def ancestor_paths(coa: DataFrame) -> DataFrame:
    """(tenant_id, account_number, ancestor, distance) for every ancestor of every account.

    Parents point within the tenant; a parent missing from the chart ends the
    chain.  The closure grows by pointer doubling — each round joins the known
    paths with themselves on (tenant, ancestor = account) — so a chain of
    length d needs about log2(d) rounds of distributed equi-joins, each cut
    from the lineage by a checkpoint.  On a cycle the walk stops before it
    revisits an account, so an account is never its own ancestor.
    """
    return _all_paths(coa).filter(F.col("ancestor") != F.col("account_number"))


def _all_paths(coa: DataFrame) -> DataFrame:
    """The closure, in which an account on a cycle is its own ancestor."""
    accounts = coa.select("tenant_id", "account_number", "parent_account")
    known = coa.select("tenant_id", F.col("account_number").alias("parent_account"))
    paths = (
        accounts.join(known, ["tenant_id", "parent_account"], "left_semi")
        .filter(F.col("parent_account") != F.col("account_number"))
        .select("tenant_id", "account_number", F.col("parent_account").alias("ancestor"), F.lit(1).alias("distance"))
    )
    paths = cut_lineage(paths)
    size = paths.count()
    while True:
        p, q = paths.alias("p"), paths.alias("q")
        longer = p.join(
            q, (F.col("p.tenant_id") == F.col("q.tenant_id")) & (F.col("p.ancestor") == F.col("q.account_number"))
        ).select(
            F.col("p.tenant_id").alias("tenant_id"),
            F.col("p.account_number").alias("account_number"),
            F.col("q.ancestor").alias("ancestor"),
            (F.col("p.distance") + F.col("q.distance")).alias("distance"),
        )
        grown = cut_lineage(
            paths.unionByName(longer)
            .groupBy("tenant_id", "account_number", "ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        new_size = grown.count()
        paths = grown
        if new_size == size:
            break
        size = new_size
    return paths


def hierarchy_rollup(coa: DataFrame, gl: DataFrame, fiscal_year: int) -> DataFrame:
    """Each account's own net for a fiscal year plus the net of every account below it.

    Own nets are one partial aggregate of the ledger per (tenant, account);
    the rollup joins them to the ancestor paths and sums per ancestor, so the
    work is proportional to the number of (account, ancestor) paths.
    """
    accounts = coa.select("tenant_id", "account_number")
    own = (
        gl.filter(F.col("fiscal_year") == F.lit(fiscal_year))
        .groupBy("tenant_id", "account_number")
        .agg(F.sum(F.col("debit_amount") - F.col("credit_amount")).alias("_own"))
    )
    own_all = accounts.join(own, ["tenant_id", "account_number"], "left").select(
        "tenant_id", "account_number", F.coalesce(F.col("_own"), F.lit(0)).cast("decimal(28,2)").alias("own_net")
    )
    paths = ancestor_paths(without_cycles(coa))
    shape = paths.groupBy("tenant_id", "account_number").agg(
        F.count("*").cast("int").alias("depth"),
        F.max_by("ancestor", "distance").alias("root_account"),
    )
    below = (
        paths.join(own_all, ["tenant_id", "account_number"])
        .groupBy("tenant_id", F.col("ancestor").alias("account_number"))
        .agg(F.sum("own_net").alias("_below"))
    )
    return (
        own_all.join(shape, ["tenant_id", "account_number"], "left")
        .join(below, ["tenant_id", "account_number"], "left")
        .select(
            "tenant_id",
            "account_number",
            F.coalesce("root_account", "account_number").alias("root_account"),
            F.coalesce(F.col("depth"), F.lit(0)).cast("int").alias("depth"),
            "own_net",
            (F.col("own_net") + F.coalesce(F.col("_below"), F.lit(0))).cast("decimal(28,2)").alias("rollup_net"),
        )
    )
