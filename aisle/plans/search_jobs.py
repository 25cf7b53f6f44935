"""Search jobs over the conformed catalog of a folder's saved catalog records.

The catalog is conformed once per folder and stored as Parquet
(:func:`aisle.plans.catalog_jobs.stored_catalog`); every search reads that
table, so filters and column pruning reach the scan.

Each job takes a session, the folder and the search parameters, and returns
a DataFrame; the parameter defaults are an example request a shopper might
send (for instance: milk products on sale, cheapest first).  Sorted results
carry ``rank``, the 1-based place in the whole order, so a result keeps its
order wherever it is stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle import config as C
from aisle.operators import display, listings, name_index, search
from aisle.operators.catalog import number_rows, source_rank
from aisle.operators.search import SearchRequest
from aisle.plans.catalog_jobs import stored_catalog as conformed
from aisle.plans.listing_jobs import products_of
from aisle.session import new_output_dir
from aisle.sources.tables import read_table

# Example requests used as parameter defaults.
MILK_ON_SALE = SearchRequest(text="mleko", on_sale=True, sort="price")
PROTEIN_WITHOUT_GLUTEN = SearchRequest(
    exclude_allergens=("lepek",), nutrient_mins={C.PROTEIN: 5.0}, sort="nutrient", nutrient="protein", descending=True
)


def _ids(df: DataFrame) -> DataFrame:
    return df.select("record_id")


def fold_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accent- and case-insensitive search keys of product names."""
    return search.fold_text(conformed(spark, base_dir))


def filter_category(spark: SparkSession, base_dir: str, category: str = C.OTHER_CATEGORY) -> DataFrame:
    """Records of one exact category; ``'Other'`` means no category."""
    return _ids(conformed(spark, base_dir).filter(search.category_predicate(category)))


def filter_price(spark: SparkSession, base_dir: str, min_price: float = 50.0, max_price: float = 200.0) -> DataFrame:
    """Records priced within an inclusive range, or with no price."""
    return _ids(conformed(spark, base_dir).filter(search.price_predicate(min_price, max_price)))


def filter_on_sale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records on sale or with a card price."""
    return _ids(conformed(spark, base_dir).filter(search.on_sale_predicate()))


def search_names(spark: SparkSession, base_dir: str, text: str = "POLO mleko") -> DataFrame:
    """Records whose name contains every search term, ignoring case and accents."""
    return _ids(conformed(spark, base_dir).filter(search.name_predicate(text)))


def flatten_allergens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's present allergens, every kind but 'free from'."""
    return search.flatten_allergens(conformed(spark, base_dir))


def undeclared_allergens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allergens named in a record's ingredients but missing from its allergen list."""
    return search.undeclared_allergens(conformed(spark, base_dir))


def exclude_allergens(spark: SparkSession, base_dir: str, terms: tuple[str, ...] = ("mlé",)) -> DataFrame:
    """Records with no present allergen containing an excluded term."""
    return _ids(conformed(spark, base_dir).filter(search.allergen_exclusion_predicate(list(terms))))


def exclude_ingredients(
    spark: SparkSession, base_dir: str, phrases: tuple[str, ...] = ("palmovy olej",)
) -> DataFrame:
    """Records whose ingredients contain no excluded phrase."""
    return _ids(conformed(spark, base_dir).filter(search.ingredient_exclusion_predicate(list(phrases))))


def filter_nutrients(
    spark: SparkSession,
    base_dir: str,
    mins: dict[str, float] | None = None,
    maxs: dict[str, float] | None = None,
) -> DataFrame:
    """Records within per-nutrient bounds (by default: at least 5 g of protein)."""
    mins = {C.PROTEIN: 5.0} if mins is None and maxs is None else mins
    return _ids(conformed(spark, base_dir).filter(search.nutrient_predicate(mins, maxs)))


def result_counts(spark: SparkSession, base_dir: str, request: SearchRequest = MILK_ON_SALE) -> DataFrame:
    """Number of matches of a search and of its result pages."""
    return search.result_counts(conformed(spark, base_dir), request)


def sort_input_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record ranked in input order."""
    return search.ranked(conformed(spark, base_dir), SearchRequest(), "record_id").select("rank", "record_id")


def sort_by_price(spark: SparkSession, base_dir: str, descending: bool = False) -> DataFrame:
    """Every record ranked by price, missing prices last."""
    req = SearchRequest(sort="price", descending=descending)
    return search.ranked(conformed(spark, base_dir), req, "record_id", "price").select("rank", "record_id", "price")


def sort_by_name(
    spark: SparkSession, base_dir: str, descending: bool = False, collation: str = "UNICODE"
) -> DataFrame:
    """Every record ranked by name under a collation, missing names as empty text."""
    req = SearchRequest(sort="name", descending=descending, collation=collation)
    return search.ranked(conformed(spark, base_dir), req, "record_id", "item_name").select("rank", "record_id", "item_name")


def sort_by_name_cs(spark: SparkSession, base_dir: str, descending: bool = False) -> DataFrame:
    """Every record ranked by name as in a Czech dictionary, with 'ch' after 'h'."""
    return sort_by_name(spark, base_dir, descending, collation="cs")


def search_by_category_label(
    spark: SparkSession, base_dir: str, label: str | None = "Čerstvé potraviny 1", text: str | None = "mleko"
) -> DataFrame:
    """Listed products of one category label whose names match, cheapest first."""
    products = products_of(spark, base_dir)
    labelled = listings.label_categories(products, read_table(spark, base_dir, "categories"))
    kept = labelled.filter(search.name_predicate(text))
    if label is not None:
        kept = kept.filter(F.col("category_label") == label)
    ranked = kept.withColumn("_source_rank", source_rank(F.col("source")))
    order = [F.col(c).asc() for c in ("sale_price", "_source_rank", "file_name", "item_pos")]
    return number_rows(ranked, order, "rank").select(
        "rank", "source", "product_url", "item_name", "category_label", "sale_price"
    )


def unit_price_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current and former unit price of every listed product, with labels."""
    return display.unit_price_offers(products_of(spark, base_dir))


def compare_retailer_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products that both retailers sell under the same name, and who is cheaper."""
    return display.compare_retailer_prices(products_of(spark, base_dir))


def compare_basket(
    spark: SparkSession, base_dir: str, items: tuple[str, ...] = ("mléko", "chléb", "máslo", "vejce", "rýže")
) -> DataFrame:
    """A shopping list priced at both retailers."""
    return display.compare_basket(conformed(spark, base_dir), list(items))


def sort_by_nutrient(
    spark: SparkSession, base_dir: str, nutrient: str = "protein", descending: bool = False
) -> DataFrame:
    """Every record ranked by one nutrient's value, missing values last."""
    req = SearchRequest(sort="nutrient", nutrient=nutrient, descending=descending)
    catalog = conformed(spark, base_dir)
    value = search.sort_nutrient_value(F.col("nutrition"), nutrient)
    with_value = catalog.withColumn("value", value if value is not None else F.lit(None).cast("double"))
    return search.ranked(with_value, req, "record_id", "value").select("rank", "record_id", "value")


def paginate(spark: SparkSession, base_dir: str, page: int = 1) -> DataFrame:
    """One page of 48 records in price order."""
    req = SearchRequest(sort="price", page=page)
    return search.page_of(conformed(spark, base_dir), req).select("rank", "record_id")


def category_facet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct categories offered by the category filter."""
    return search.category_facet(conformed(spark, base_dir))


def allergen_facet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct present allergens offered by the allergen filters."""
    return search.allergen_facet(conformed(spark, base_dir))


def nutrient_facet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct nutrition keys offered for nutrient bounds."""
    return search.nutrient_facet(conformed(spark, base_dir))


def search_products(spark: SparkSession, base_dir: str, request: SearchRequest = MILK_ON_SALE) -> DataFrame:
    """The flagship search: every set filter, one sort, one page of 48."""
    out = search.search(conformed(spark, base_dir), request)
    return out.select("rank", "record_id", "item_name", "price", "sale_price")


def search_with_facets(
    spark: SparkSession, base_dir: str, request: SearchRequest = PROTEIN_WITHOUT_GLUTEN
) -> DataFrame:
    """One search as the search page shows it: the page, the count and the facets."""
    return search.search_with_facets(conformed(spark, base_dir), request)


def offer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effective and former price of each product, with labels and badge."""
    out = display.offer_summary(conformed(spark, base_dir))
    return out.select("record_id", "name", "effective", "effective_label", "former", "former_label", "badge")


def allergen_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per product, allergen kind and allergen, with its class."""
    return display.allergen_table(conformed(spark, base_dir))


def nutrition_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per product and nutrient, with its display label and the basis."""
    return display.nutrition_table(conformed(spark, base_dir))


def detail_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which parts of each product's detail view have something to show."""
    return display.detail_availability(conformed(spark, base_dir))


def parse_quantities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every nutrition entry with its display text read as a number."""
    return display.parse_quantities(conformed(spark, base_dir))


def _over_catalog(select: str) -> str:
    """A reference query over the conformed catalog's scalar columns as ``catalog``."""
    from aisle.plans.catalog_jobs import CONFORMED_FIELDS_SQL

    return f"WITH catalog AS ({CONFORMED_FIELDS_SQL})\n{select}"


# Reference SQL (DuckDB) of the searches with their default parameters.  Folding
# uses DuckDB's strip_accents, which removes the same combining marks for the
# Latin letters of product names.

# filter_category('Other'): records with no category.
FILTER_CATEGORY_SQL = _over_catalog("SELECT record_id FROM catalog WHERE product_category IS NULL")

# filter_price(50, 200): price within the bounds, or no price.
FILTER_PRICE_SQL = _over_catalog(
    "SELECT record_id FROM catalog WHERE price IS NULL OR (price >= 50 AND price <= 200)"
)

# filter_on_sale: a sale price other than the original, or a card requirement.
FILTER_ON_SALE_SQL = _over_catalog(
    "SELECT record_id FROM catalog WHERE (sale_price IS NOT NULL AND sale_price IS DISTINCT FROM original_price)"
    " OR length(sale_requirement) > 0"
)

# search_names('POLO mleko'): every folded term in the folded name.
SEARCH_NAMES_SQL = _over_catalog(
    "SELECT record_id FROM catalog"
    " WHERE contains(strip_accents(lower(item_name)), 'polo') AND contains(strip_accents(lower(item_name)), 'mleko')"
)

# exclude_ingredients(['palmovy olej']): folded ingredients without the phrase.
EXCLUDE_INGREDIENTS_SQL = _over_catalog(
    "SELECT record_id FROM catalog"
    " WHERE coalesce(ingredients, '') = '' OR NOT contains(strip_accents(lower(ingredients)), 'palmovy olej')"
)

# result_counts of 'mleko' on sale.
RESULT_COUNTS_SQL = _over_catalog(
    "SELECT count(*) AS matches, greatest(1, CAST(ceil(count(*) / 48.0) AS BIGINT)) AS pages FROM catalog"
    " WHERE contains(strip_accents(lower(item_name)), 'mleko')"
    " AND ((sale_price IS NOT NULL AND sale_price IS DISTINCT FROM original_price) OR length(sale_requirement) > 0)"
)

# sort_input_order: every record in menu, file and position order.
SORT_INPUT_ORDER_SQL = _over_catalog(
    "SELECT row_number() OVER (ORDER BY source_rank, file_name, pos, record_id) AS rank, record_id FROM catalog"
)

# sort_by_price ascending: missing prices last, ties in input order.
SORT_BY_PRICE_SQL = _over_catalog(
    "SELECT row_number() OVER (ORDER BY price ASC NULLS LAST, source_rank, file_name, pos, record_id) AS rank,"
    " record_id, price FROM catalog"
)

# paginate: page 1 of the price order.
PAGINATE_SQL = f"SELECT rank, record_id FROM ({SORT_BY_PRICE_SQL}) WHERE rank BETWEEN 1 AND 48"

# search_products: 'mleko' on sale, cheapest first, page 1.
SEARCH_PRODUCTS_SQL = _over_catalog(
    "SELECT * FROM (SELECT row_number() OVER (ORDER BY price ASC NULLS LAST, source_rank, file_name, pos, record_id)"
    " AS rank, record_id, item_name, price, sale_price FROM catalog"
    " WHERE contains(strip_accents(lower(item_name)), 'mleko')"
    " AND ((sale_price IS NOT NULL AND sale_price IS DISTINCT FROM original_price) OR length(sale_requirement) > 0))"
    " WHERE rank <= 48"
)

# category_facet: distinct categories, 'Other' for none.
CATEGORY_FACET_SQL = _over_catalog("SELECT DISTINCT coalesce(product_category, 'Other') AS category FROM catalog")

# detail_availability: which detail parts each record has.
DETAIL_AVAILABILITY_SQL = _over_catalog(
    "SELECT record_id, coalesce(length(ingredients) > 0, false) AS has_ingredients,"
    " has_allergy_kinds AS has_allergens, has_nutrition,"
    " NOT (coalesce(length(ingredients) > 0, false) OR has_allergy_kinds OR has_nutrition) AS no_details"
    " FROM catalog"
)

# Nutrition keys and present allergens of the stored records, in DuckDB SQL, for
# the reference SQL of the facets: English nutrient keys get their Czech labels
# and allergen kinds their Czech names, as the conformed catalog holds them.
_NUTRITION_KEYS_SQL = r"""
WITH objects AS (
    SELECT json_extract(record, '$.nutrition') AS nutrition
    FROM catalog_records
    WHERE json_valid(record) AND json_type(record) = 'OBJECT' AND json_type(record, '$.nutrition') = 'OBJECT'
), entries AS (
    SELECT nutrition, unnest(json_keys(nutrition)) AS k FROM objects
)
SELECT
    CASE k
        WHEN 'energy_kj' THEN 'Energetická hodnota kJ'
        WHEN 'energy_kcal' THEN 'Energetická hodnota kcal'
        WHEN 'fat' THEN 'Tuky'
        WHEN 'saturates' THEN 'z toho nasycené mastné kyseliny'
        WHEN 'carbohydrates' THEN 'Sacharidy'
        WHEN 'sugars' THEN 'z toho cukry'
        WHEN 'protein' THEN 'Bílkoviny'
        WHEN 'salt' THEN 'Sůl'
        WHEN 'fiber' THEN 'Vláknina'
        WHEN 'per_serving' THEN 'Výživové údaje na'
        ELSE k
    END AS nutrient
FROM entries
WHERE json_type(nutrition, '$."' || k || '"') <> 'NULL'
"""

_PRESENT_ALLERGENS_SQL = r"""
WITH chosen AS (
    SELECT CASE WHEN coalesce(json_type(record, '$.allergies'), 'NULL') <> 'NULL'
                THEN json_extract(record, '$.allergies') ELSE json_extract(record, '$.allergens') END AS a
    FROM catalog_records
    WHERE json_valid(record) AND json_type(record) = 'OBJECT'
), lists AS (
    SELECT a AS items FROM chosen WHERE json_type(a) = 'ARRAY'
    UNION ALL
    SELECT json_extract(a, '$."' || k || '"') AS items
    FROM (SELECT a, unnest(json_keys(a)) AS k FROM chosen WHERE json_type(a) = 'OBJECT')
    WHERE json_type(a, '$."' || k || '"') = 'ARRAY' AND k NOT IN ('Neobsahuje', 'free_from')
)
SELECT unnest(json_extract_string(items, '$[*]')) AS allergen FROM lists
"""

# nutrient_facet: distinct nutrition keys without the basis key.
NUTRIENT_FACET_SQL = (
    f"SELECT DISTINCT nutrient FROM ({_NUTRITION_KEYS_SQL}) WHERE nutrient <> 'Výživové údaje na'"
)

# allergen_facet: distinct present allergens, null entries dropped.
ALLERGEN_FACET_SQL = f"SELECT DISTINCT allergen FROM ({_PRESENT_ALLERGENS_SQL}) WHERE allergen IS NOT NULL"

# offer_summary: effective and former price with two-decimal labels, the name
# or 'Unnamed', and the card badge.  Prices hold at most two decimals, so the
# labels never meet a rounding tie.
OFFER_SUMMARY_SQL = _over_catalog(
    "SELECT record_id, coalesce(item_name, 'Unnamed') AS name, effective,"
    " CASE WHEN effective IS NULL THEN '—' ELSE printf('%.2f', effective) || ' Kč' END AS effective_label,"
    " former,"
    " CASE WHEN former IS NULL THEN '—' ELSE printf('%.2f', former) || ' Kč' END AS former_label,"
    " sale_requirement AS badge"
    " FROM (SELECT *, coalesce(sale_price, price) AS effective,"
    " CASE WHEN original_price IS NOT NULL AND original_price IS DISTINCT FROM coalesce(sale_price, price)"
    " THEN original_price END AS former FROM catalog)"
)

# fold_text: lower case with accents removed.  DuckDB's strip_accents drops the
# same combining marks as NFD folding for the letters of product names.
FOLD_TEXT_SQL = _over_catalog("SELECT record_id, strip_accents(lower(item_name)) AS folded_name FROM catalog")


# Searches that a shop's staff repeat: a text in the name, and a phrase to keep out of the ingredients.
FREQUENT_SEARCHES = (("POLO mleko", None), ("zlata louka", "palmový olej"), ("ýr", None), ("1 kg", "CUKR"))


def search_saved_index(
    spark: SparkSession,
    base_dir: str,
    searches: Sequence[name_index.Search] = FREQUENT_SEARCHES,
    index_dir: str | None = None,
) -> DataFrame:
    """The matches of many searches, from a saved index of the catalog's names.

    The index at ``index_dir`` is brought up to date first; without it, a new one is made.
    """
    path = index_dir or new_output_dir(spark, "name_index")
    name_index.add_records(conformed(spark, base_dir), path)
    return name_index.search_index(spark, path, searches)
