"""Taking over the accounts, products and orders of another shop."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe import schemas
from shopframe.operators.changes import ChangeSet, new_ids, settle
from shopframe.sources.tables import Shop

#: The tables that are taken over, and what their columns refer to. Parents come first.
PARENTS = {
    "accounts": {},
    "products": {"category_id": "categories"},
    "order_headers": {"user_id": "accounts"},
    "order_lines": {"order_id": "order_headers", "product_id": "products"},
}
REQUIRED = {"accounts": ("gender", "email", "phone"), "order_headers": ("total", "payment_method"), "order_lines": ("quantity", "price")}
LIMITED = {"accounts": ("name", "email", "phone", "role"), "products": ("name",)}
CHOICES = {"accounts": {"gender": schemas.GENDERS},
           "order_headers": {"status": schemas.ORDER_STATUSES, "payment_method": schemas.ORDER_PAYMENT_METHODS}}
NOT_NEGATIVE = {"products": ("price", "discount_price")}
UNIQUE = {"accounts": (("email",), ("phone",)), "products": (("name", "category_id"),)}
#: References to what isn't taken over: the other shop's addresses and its payment gateway.
LEFT_BEHIND = {"order_headers": ("address_id", "phonepe_order_id")}


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conditions], F.lit(False))


def _mark_taken(rows: DataFrame, held: DataFrame, columns: tuple[str, ...], name: str) -> DataFrame:
    """Add ``name``: true where a row of ``held``, or another one of ``rows``, has the same values. Nulls equal nothing."""
    values = lambda df, new: df.dropna(subset=list(columns)).select(*columns, F.lit(new).alias("new"))
    taken = (values(held, 0).unionByName(values(rows, 1)).groupBy(*columns).agg(F.count("*").alias("n"), F.sum("new").alias("new"))
             .where("new > 0 and n > 1").select(*columns, F.lit(True).alias(name)))
    return rows.join(taken, list(columns), "left")


def _judged(shop: Shop, table: str, rows: DataFrame, numbers: dict[str, DataFrame]) -> DataFrame:
    """The rows with the rules that they ``broke``, and with their parents' new ids in ``new_<column>``."""
    c, limits = F.col, schemas.LENGTH_LIMITS.get(table, {})
    taken = [f"taken_{'_'.join(columns)}" for columns in UNIQUE.get(table, ())]
    for columns, name in zip(UNIQUE.get(table, ()), taken):
        rows = _mark_taken(rows, shop.table(table), columns, name)
    for column, parent in PARENTS[table].items():
        rows = rows.join(numbers[parent].select(c("staged_id").alias(column), c("id").alias(f"new_{column}")), column, "left")
    rules = {
        "missing": [c(x).isNull() for x in REQUIRED.get(table, ())],
        "not_allowed": [~c(x).isin(*values) for x, values in CHOICES.get(table, {}).items()] + [c(x) < 0 for x in NOT_NEGATIVE.get(table, ())],
        "taken": [c(x) for x in taken],
        "too_long": [F.length(x) > limits[x] for x in LIMITED.get(table, ())],
        "unknown_parent": [c(x).isNotNull() & c(f"new_{x}").isNull() for x in PARENTS[table]],
    }
    broken = F.array_compact(F.array(*[F.when(_any(found), rule) for rule, found in rules.items()]))
    return rows.withColumn("broken", broken).drop(*taken)


def load_staged_rows(shop: Shop, staged: dict[str, DataFrame]) -> ChangeSet:
    """Append the rows of another shop that keep this shop's rules, and set the others aside.

    ``staged`` has accounts, products, order_headers and order_lines with this shop's columns. They refer to each other by
    the other shop's ids, which are unique per table, and to this shop's categories. Accepted rows get new ids, and so do
    their references. A row is set aside with all rules that it breaks: 'missing', 'not_allowed', 'taken' (its email, phone
    or name within a category is also that of a row of the shop or of another staged row, accepted or not), 'too_long',
    and 'unknown_parent' (what it refers to isn't there, or was set aside itself). A null only breaks 'missing'.

    Side outputs: ``quarantine_<table>`` (the rows set aside), ``ids_<table>`` (old and new ids) and ``rule_counts`` (rows per
    table and rule; those without a rule were accepted).
    """
    numbers = {"categories": shop.categories.select(F.col("id").alias("staged_id"), "id").distinct()}
    reports, added, extra = [], {}, {}
    for table in PARENTS:
        fields = schemas.ALL_TABLES[table].names
        rows = settle(_judged(shop, table, staged[table].select(*fields), numbers))
        accepted = F.size("broken") == 0
        numbers[table] = settle(new_ids(rows.where(accepted).select(F.col("id").alias("staged_id")), shop.table(table), order=("staged_id",)))
        moved = {x: F.col(f"new_{x}") for x in PARENTS[table]} | {x: F.lit(None).cast(schemas.ALL_TABLES[table][x].dataType) for x in LEFT_BEHIND.get(table, ())}
        new = (rows.where(accepted).withColumns(moved).withColumnRenamed("id", "staged_id").join(numbers[table], "staged_id").select(*fields))
        added[table] = (shop.table(table), new)
        extra |= {f"quarantine_{table}": rows.where(~accepted).select(*fields, "broken"), f"ids_{table}": numbers[table]}
        reports.append(rows.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), accepted.alias("accepted"), "broken"))
    report = reduce(DataFrame.unionByName, reports)
    extra["rule_counts"] = report.select("table_name", F.explode_outer("broken").alias("rule")).groupBy("table_name", "rule").agg(F.count("*").alias("rows"))
    return ChangeSet(report, added=added, extra=extra)
