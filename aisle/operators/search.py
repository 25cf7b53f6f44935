"""Product search over the conformed catalog: filters, sorts, paging and facets.

Every filter is a boolean ``Column`` that is never null, so filters combine
with ``&`` into one ``Filter`` node that Catalyst pushes next to the scan.
Sorts always end with the catalog's input order (source rank, file,
position, record id), which makes every order total and reproducible, the
way a stable sort keeps input order among ties.

A page of results is a top-k: ``orderBy(...).offset(...).limit(...)`` is
planned as ``TakeOrderedAndProject``, where each task keeps only its best
``page * 48`` rows, so a page never sorts the whole catalog.  Orders that
number every row use a range-partitioned sort instead of a one-partition
window.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aisle import config as C
from aisle.functions.numbers import parse_quantity
from aisle.functions.text import fold, fold_python, nonempty, strip
from aisle.operators.catalog import ORDER_COLUMNS, number_rows


def input_order() -> list[Column]:
    """The catalog's input order, made total by the record id."""
    return [F.col(c).asc() for c in ORDER_COLUMNS] + [F.col("record_id").asc()]


# ---- text ---------------------------------------------------------------


def fold_text(catalog: DataFrame) -> DataFrame:
    """The accent- and case-insensitive search key of every product name."""
    return catalog.select("record_id", fold(F.col("item_name")).alias("folded_name"))


def search_terms(text: str | None) -> list[str]:
    """The folded terms of a search text, which white space separates."""
    return [fold_python(t) for t in (text or "").lower().split()]


def name_predicate(text: str | None) -> Column:
    """Every whitespace-separated term, folded, occurs in the folded name."""
    terms = search_terms(text)
    if not terms:
        return F.lit(True)
    folded = fold(F.col("item_name"))
    matched = F.lit(True)
    for term in dict.fromkeys(terms):
        matched = matched & folded.contains(F.lit(term))
    return F.coalesce(matched, F.lit(False))


# ---- simple filters -----------------------------------------------------


def category_predicate(category: str | None) -> Column:
    """Exact category; ``'Other'`` matches products without a category."""
    if not category:
        return F.lit(True)
    cat = F.col("product_category")
    matched = cat == F.lit(category)
    if category == C.OTHER_CATEGORY:
        matched = matched | ~nonempty(cat)
    return F.coalesce(matched, F.lit(False))


def price_predicate(min_price: float | None = None, max_price: float | None = None) -> Column:
    """Inclusive price range; bounds of zero or less are ignored; a null price passes."""
    price = F.col("price")
    ok = F.lit(True)
    if min_price is not None and not math.isnan(min_price) and min_price > 0:
        ok = ok & (price >= F.lit(float(min_price)))
    if max_price is not None and not math.isnan(max_price) and max_price > 0:
        ok = ok & (price <= F.lit(float(max_price)))
    return price.isNull() | F.coalesce(ok, F.lit(False))


def on_sale_predicate() -> Column:
    """A sale price that differs from the original (null original counts), or a card requirement."""
    sale = F.col("sale_price")
    differs = sale.isNotNull() & ~sale.eqNullSafe(F.col("original_price"))
    return differs | nonempty(F.col("sale_requirement"))


# ---- allergens and ingredients ------------------------------------------


def present_allergens(allergies: Column) -> Column:
    """Allergens of every kind except ``Neobsahuje``, concatenated; null gives ``[]``."""
    kept = F.filter(
        F.map_entries(allergies),
        lambda e: (e["key"] != F.lit(C.FREE_FROM)) & e["value"].isNotNull(),
    )
    flat = F.flatten(F.transform(kept, lambda e: e["value"]))
    return F.coalesce(flat, F.array().cast("array<string>"))


def flatten_allergens(catalog: DataFrame) -> DataFrame:
    """Each product's present allergens, duplicates kept."""
    return catalog.select("record_id", present_allergens(F.col("allergies")).alias("allergens"))


def _leads(folded: Column) -> Column:
    """Every run of three characters in a text, and every single one."""
    runs = [F.regexp_extract_all(folded, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in (1, 3)]
    return F.array_distinct(F.concat(*runs))


def undeclared_allergens(catalog: DataFrame, few: int = 500) -> DataFrame:
    """Allergens that a product's ingredients name but its allergen list lacks, one row for each.

    The allergens looked for are all that any product of the catalog declares.
    Usually they are few, and each text is searched for them where it is.  Where
    they are more than ``few``, products and allergens meet on the allergen's first
    three characters (its first one, if it is shorter), and those that meet are
    compared in full.  Letter case and accents do not matter.
    """
    read = catalog.select(
        "record_id",
        "item_name",
        fold(F.col("ingredients")).alias("ingredients"),
        F.transform(F.array_compact(present_allergens(F.col("allergies"))), fold).alias("declared"),
        (F.size(present_allergens(F.col("allergies"))) == 0).alias("no_allergen_data"),
    )
    terms = read.select(F.explode("declared").alias("entry")).select(strip(F.col("entry")).alias("allergen"))
    terms = terms.filter("allergen != ''").distinct()
    listed = [row["allergen"] for row in terms.limit(few + 1).collect()]
    if len(listed) <= few:
        every = F.array(*map(F.lit, sorted(listed))).cast("array<string>")
        found = F.filter(every, lambda allergen: F.coalesce(F.col("ingredients").contains(allergen), F.lit(False)))
        named = read.withColumn("allergen", F.explode(found))
    else:
        lead = F.when(F.length("allergen") < 3, F.substring("allergen", 1, 1)).otherwise(F.substring("allergen", 1, 3))
        # Only ids are repeated for every run of characters, not the texts.
        leads = read.select("record_id", F.explode(_leads(F.col("ingredients"))).alias("lead"))
        near = leads.join(terms.withColumn("lead", lead), "lead").select("record_id", "allergen").distinct()
        named = read.join(near, "record_id").filter(F.col("ingredients").contains(F.col("allergen")))
    declared = F.exists("declared", lambda entry: entry.contains(F.col("allergen")))
    return named.filter(~declared).select("record_id", "allergen", "item_name", "no_allergen_data")


def allergen_exclusion_predicate(terms: list[str] | None) -> Column:
    """No present allergen contains an excluded term; case ignored, accents kept."""
    terms = [t.lower() for t in (terms or [])]
    if not terms:
        return F.lit(True)
    allergens = present_allergens(F.col("allergies"))

    def hit(a: Column) -> Column:
        low = F.lower(a)
        found = F.lit(False)
        for t in dict.fromkeys(terms):
            found = found | low.contains(F.lit(t))
        return F.coalesce(found, F.lit(False))

    return ~F.exists(allergens, hit)


def ingredient_exclusion_predicate(phrases: list[str] | None) -> Column:
    """The folded ingredients contain no folded phrase; empty ingredients pass."""
    phrases = [fold_python(p) for p in (phrases or [])]
    if not phrases:
        return F.lit(True)
    folded = fold(F.col("ingredients"))
    found = F.lit(False)
    for p in dict.fromkeys(phrases):
        found = found | folded.contains(F.lit(p))
    return ~nonempty(F.col("ingredients")) | ~F.coalesce(found, F.lit(False))


# ---- nutrients ----------------------------------------------------------


def nutrient_value(nutrition: Column, key: str) -> Column:
    """The numeric value of one exact nutrition key, or null."""
    return parse_quantity(F.try_element_at(nutrition, F.lit(key)))


def nutrient_predicate(mins: dict[str, float] | None = None, maxs: dict[str, float] | None = None) -> Column:
    """Inclusive bounds per nutrition key; a null map passes, a missing value fails."""
    nutrition = F.col("nutrition")
    ok = F.lit(True)
    for key, bound in (mins or {}).items():
        if bound is not None:
            ok = ok & F.coalesce(nutrient_value(nutrition, key) >= F.lit(float(bound)), F.lit(False))
    for key, bound in (maxs or {}).items():
        if bound is not None:
            ok = ok & F.coalesce(nutrient_value(nutrition, key) <= F.lit(float(bound)), F.lit(False))
    return nutrition.isNull() | ok


def sort_nutrient_value(nutrition: Column, nutrient: str) -> Column | None:
    """Value of the first alias of ``nutrient`` with a non-null entry, read as a number."""
    aliases = C.NUTRIENT_SORT_ALIASES.get(nutrient)
    if not aliases:
        return None
    text = F.coalesce(*[F.try_element_at(nutrition, F.lit(a)) for a in aliases])
    return parse_quantity(text)


# ---- the request --------------------------------------------------------


@dataclass(frozen=True)
class SearchRequest:
    """One search as the search page sends it; unset fields disable their filter.

    ``sort`` is ``'input'``, ``'price'``, ``'name'`` or ``'nutrient'`` (then
    ``nutrient`` names one of the sort aliases, such as ``'protein'``).
    """

    text: str | None = None
    category: str | None = None
    min_price: float | None = None
    max_price: float | None = None
    on_sale: bool = False
    exclude_allergens: tuple[str, ...] = ()
    allergen_free: tuple[str, ...] = ()
    exclude_ingredients: tuple[str, ...] = ()
    nutrient_mins: dict[str, float] = field(default_factory=dict)
    nutrient_maxs: dict[str, float] = field(default_factory=dict)
    sort: str = "input"
    descending: bool = False
    nutrient: str | None = None
    collation: str = "UNICODE"
    page: int = 1
    page_size: int = C.PAGE_SIZE


def request_predicate(req: SearchRequest) -> Column:
    """All set filters of a request combined with AND."""
    pred = category_predicate(req.category) & price_predicate(req.min_price, req.max_price)
    if req.on_sale:
        pred = pred & on_sale_predicate()
    pred = pred & name_predicate(req.text)
    pred = pred & allergen_exclusion_predicate(list(req.exclude_allergens))
    pred = pred & allergen_exclusion_predicate(list(req.allergen_free))
    pred = pred & ingredient_exclusion_predicate(list(req.exclude_ingredients))
    if req.nutrient_mins or req.nutrient_maxs:
        pred = pred & nutrient_predicate(req.nutrient_mins, req.nutrient_maxs)
    return pred


def matching(catalog: DataFrame, req: SearchRequest) -> DataFrame:
    """Catalog rows that pass every set filter of the request."""
    return catalog.filter(request_predicate(req))


def _key_order(key: Column, descending: bool) -> list[Column]:
    return [key.desc_nulls_last() if descending else key.asc_nulls_last()]


def sort_key(req: SearchRequest) -> tuple[str, Column] | None:
    """The name and expression of the request's sort key; None for input order."""
    if req.sort == "price":
        return "price", F.col("price")
    if req.sort == "name":
        return "item_name", F.collate(F.coalesce(F.col("item_name"), F.lit("")), req.collation)
    if req.sort == "nutrient" and req.nutrient:
        value = sort_nutrient_value(F.col("nutrition"), req.nutrient)
        if value is not None:
            return "value", value
    return None


def with_sort_key(df: DataFrame, req: SearchRequest) -> tuple[DataFrame, list[Column]]:
    """The rows with a ``_key`` column and the total order of the request."""
    key = sort_key(req)
    if key is None:
        return df, input_order()
    return df.withColumn("_key", key[1]), _key_order(F.col("_key"), req.descending) + input_order()


def ranked(df: DataFrame, req: SearchRequest, *columns: str) -> DataFrame:
    """Every row with its 1-based ``rank`` in the request's order, and the named columns or all."""
    keyed, order = with_sort_key(df, req)
    return number_rows(keyed, order, "rank", columns or df.columns)


def page_of(df: DataFrame, req: SearchRequest) -> DataFrame:
    """One page of the request's order, with ``rank`` the place in the whole order.

    Only ``page * page_size`` rows per task survive the top-k, so the cost is
    a scan plus a tiny merge, whatever the size of the catalog.
    """
    if req.page < 1:
        raise ValueError("pages are numbered from 1")
    keyed, order = with_sort_key(df, req)
    start = (req.page - 1) * req.page_size
    top = keyed.orderBy(*order).offset(start).limit(req.page_size)
    # The page has at most page_size rows, so numbering it in one task is fine.
    rank = F.row_number().over(Window.orderBy(*order)) + F.lit(start)
    out = top.withColumn("rank", rank.cast("bigint"))
    return out.drop("_key") if "_key" in keyed.columns else out


def search(catalog: DataFrame, req: SearchRequest) -> DataFrame:
    """The flagship search: filters, sort and one page."""
    return page_of(matching(catalog, req), req)


def result_counts(catalog: DataFrame, req: SearchRequest) -> DataFrame:
    """Number of matches and of result pages (at least one)."""
    n = F.count(F.lit(1))
    return matching(catalog, req).agg(
        n.alias("matches"),
        F.greatest(F.lit(1), F.ceil(n / F.lit(req.page_size))).cast("bigint").alias("pages"),
    )


# ---- facets -------------------------------------------------------------


def category_facet(catalog: DataFrame) -> DataFrame:
    """Distinct categories for the category filter; missing ones become ``'Other'``."""
    cat = F.when(nonempty(F.col("product_category")), F.col("product_category")).otherwise(
        F.lit(C.OTHER_CATEGORY)
    )
    return catalog.select(cat.alias("category")).distinct()


def allergen_facet(catalog: DataFrame) -> DataFrame:
    """Distinct present allergens for the allergen filters, case-sensitive."""
    return (
        catalog.select(F.explode(present_allergens(F.col("allergies"))).alias("allergen"))
        .filter(F.col("allergen").isNotNull())
        .distinct()
    )


def nutrient_facet(catalog: DataFrame) -> DataFrame:
    """Distinct nutrition keys for the nutrient bounds, without the basis key."""
    return (
        catalog.select(F.explode(F.map_keys("nutrition")).alias("nutrient"))
        .filter(F.col("nutrient") != F.lit(C.BASIS_KEY))
        .distinct()
    )


def search_with_facets(catalog: DataFrame, req: SearchRequest) -> DataFrame:
    """A search page as a user sees it: the page, the match count and the facet lists.

    Facets cover the whole catalog, not the filtered result.
    """
    rows = search(catalog, req).select(
        F.lit("row").alias("part"), "rank", "record_id", F.lit(None).cast("string").alias("value")
    )
    counts = result_counts(catalog, req).select(
        F.lit("count").alias("part"),
        F.lit(None).cast("bigint").alias("rank"),
        F.lit(None).cast("bigint").alias("record_id"),
        F.col("matches").cast("string").alias("value"),
    )

    def facet(df: DataFrame, part: str, col: str) -> DataFrame:
        return df.select(
            F.lit(part).alias("part"),
            F.lit(None).cast("bigint").alias("rank"),
            F.lit(None).cast("bigint").alias("record_id"),
            F.col(col).alias("value"),
        )

    return (
        rows.unionByName(counts)
        .unionByName(facet(category_facet(catalog), "category", "category"))
        .unionByName(facet(allergen_facet(catalog), "allergen", "allergen"))
        .unionByName(facet(nutrient_facet(catalog), "nutrient", "nutrient"))
    )
