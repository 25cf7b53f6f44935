"""Detail look-up responses to product facts.

``resolve_attempts`` reduces the append-only attempt log to one outcome per
provider and key.  It is written as two map-side-combined aggregations, so a
key that was retried millions of times (one rate-limited barcode can hold a
large share of the log) is reduced inside each map task and never lands
whole in one reducer.  The successful bodies are then parsed once into
variants, and each extractor is a projection over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aisle import config as C
from aisle.functions import json as J
from aisle.functions.numbers import PLAIN_DECIMAL, STYLES
from aisle.functions.sizing import broadcast_if_small
from aisle.functions.text import capitalise, strip
from aisle.session import checkpointed

# Outcome codes used inside the attempt aggregation.
_RETRY, _OK, _NOT_FOUND, _ERROR = 0, 1, 2, 3

# Attempts of one key that may meet in one task when they are counted again.
_ATTEMPT_RUN = 1000


def _outcome_code(status: Column, error: Column) -> Column:
    retry_text = F.lower(error).rlike("|".join(C.RETRY_WORDS))
    retryable = status.isin(*C.RETRY_STATUSES) | (status.isNull() & F.coalesce(retry_text, F.lit(False)))
    return (
        F.when(retryable, F.lit(_RETRY))
        .when(status == 200, F.lit(_OK))
        .when(status == 404, F.lit(_NOT_FOUND))
        .otherwise(F.lit(_ERROR))
    )


def resolve_attempts(responses: DataFrame) -> DataFrame:
    """One outcome per (provider, lookup_key) from the attempt log.

    Repeated log lines of one attempt count once (least ``response_id``).
    Attempts with status 429 or 503, or with no status and an error text that
    mentions ``429``, ``503``, ``rate`` or ``too many``, are retried; any other
    attempt is final.  The first final attempt decides: ``ok`` (200),
    ``not_found`` (404) or ``error``.  With none, the key is ``retry`` after
    ``min(60, 2^(k-1))`` seconds for ``k`` retried attempts, or ``gave_up``
    once ``k`` reaches 10.
    """
    keys = ["provider", "lookup_key"]
    coded = responses.select(
        *keys, "attempt", "response_id", _outcome_code(F.col("status"), F.col("error")).alias("code")
    )
    per_attempt = coded.groupBy(*keys, "attempt").agg(
        F.min("response_id").alias("response_id"),
        F.min_by("code", "response_id").alias("code"),
    )
    final_order = F.when(F.col("code") != _RETRY, F.col("attempt"))
    per_key = per_attempt.groupBy(*keys).agg(
        F.min(final_order).alias("final_attempt"),
        F.min_by("code", final_order).alias("final_code"),
        F.min_by("response_id", final_order).alias("final_response_id"),
        F.count(F.when(F.col("code") == _RETRY, 1)).alias("retries"),
        F.max(F.when(F.col("code") == _RETRY, F.col("attempt"))).alias("last_retry"),
    )
    # Read for the outcome and for the keys below; saved, so the log is not reduced twice.
    per_key = checkpointed(per_key)
    # Every attempt before the first final one is a retry, so when no retry
    # comes after it the attempts so far are the retries plus the final one.
    # Only keys retried again after finishing (rare) count their earlier
    # attempts through a join, by runs of attempts, so that a key with very
    # many of them is spread over many tasks.  While those keys are few, the log
    # is cut to them where it is read.
    run = lambda attempt: F.floor(attempt / _ATTEMPT_RUN)
    later_retries = per_key.filter(
        F.col("final_attempt").isNotNull() & (F.col("last_retry") > F.col("final_attempt"))
    ).select(*keys, "final_attempt", F.explode(F.sequence(F.lit(0), run(F.col("final_attempt")))).alias("run"))
    so_far = (
        responses.select(*keys, "attempt", run(F.col("attempt")).alias("run"))
        .join(broadcast_if_small(later_retries), [*keys, "run"])
        .filter(F.col("attempt") <= F.col("final_attempt"))
        .select(*keys, "attempt")
        .distinct()
        .groupBy(*keys)
        .agg(F.count("*").alias("so_far"))
    )
    resolved = per_key.join(so_far, keys, "left")
    k = F.col("retries")
    outcome = F.when(F.col("final_code") == _OK, "ok").when(F.col("final_code") == _NOT_FOUND, "not_found")
    outcome = outcome.when(F.col("final_code") == _ERROR, "error").when(k >= C.MAX_ATTEMPTS, "gave_up")
    outcome = outcome.otherwise("retry")
    has_final = F.col("final_code").isNotNull()
    return resolved.select(
        *keys,
        outcome.alias("outcome"),
        F.col("final_response_id").alias("response_id"),
        F.when(has_final, F.coalesce(F.col("so_far"), F.col("retries") + 1))
        .otherwise(F.least(k, F.lit(C.MAX_ATTEMPTS)))
        .cast("int")
        .alias("attempts"),
        F.when(~has_final & (k < C.MAX_ATTEMPTS), F.least(F.lit(C.MAX_DELAY_S), F.pow(2.0, k - 1)))
        .cast("double")
        .alias("delay_s"),
    )


def resolve_listing_requests(requests: DataFrame) -> DataFrame:
    """One outcome per (provider, lookup_key) of a log of listing requests.

    Listings are asked for up to five times, and only an overload (503) is
    tried again, after 1, 2, 4 and 8 seconds.  Any other response is final:
    ``ok`` below status 400 with a JSON body, else ``error``.  Attempts are
    numbered after a window with a map-side limit, so a key with very many of
    them sends few rows to its task.
    """
    keys = ["provider", "lookup_key"]
    status = F.col("status")
    read = F.coalesce((status < 400) & F.try_parse_json("body").isNotNull(), F.lit(False))
    final = status.isNull() | (status != 503)
    coded = requests.select(*keys, "attempt", F.struct("response_id", final.alias("final"), read.alias("ok")).alias("r"))
    once = coded.groupBy(*keys, "attempt").agg(F.min("r").alias("r"))
    order = Window.partitionBy(*keys).orderBy("attempt")
    counted = once.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= C.LISTING_ATTEMPTS)
    per_key = counted.groupBy(*keys).agg(
        F.min(F.when(F.col("r.final"), F.struct("n", "r"))).alias("end"), F.count("*").cast("int").alias("tries")
    )
    end, tries = F.col("end"), F.col("tries")
    outcome = F.when(end["r"]["ok"], "ok").when(end.isNotNull(), "error").when(tries >= C.LISTING_ATTEMPTS, "gave_up")
    waiting = end.isNull() & (tries < C.LISTING_ATTEMPTS)
    return per_key.select(
        *keys,
        outcome.otherwise("retry").alias("outcome"),
        end["r"]["response_id"].alias("response_id"),
        F.coalesce(end["n"], tries).alias("attempts"),
        F.when(waiting, F.pow(F.lit(2.0), tries - 1)).alias("delay_s"),
    )


def final_bodies(responses: DataFrame, resolved: DataFrame, provider: str | None = None) -> DataFrame:
    """The body of each ``ok`` outcome, parsed once into a variant ``doc``.

    Only status-200 rows can be the final success, so the log is cut to those
    before the join on ``response_id``.  ``doc`` is null when the body does
    not parse as JSON.
    """
    ok = resolved.filter(F.col("outcome") == "ok")
    bodies = responses.filter(F.col("status") == 200)
    if provider is not None:
        ok = ok.filter(F.col("provider") == provider)
        bodies = bodies.filter(F.col("provider") == provider)
    joined = ok.select("provider", "lookup_key", "response_id").join(
        bodies.select("response_id", "body"), "response_id"
    )
    return joined.withColumn("doc", F.try_parse_json("body")).drop("body")


def _formatted(value: Column, style: str, unit: str) -> Column:
    return F.concat(STYLES[style](value), F.lit(unit))


def _map_without_nulls(pairs: list[tuple[str, Column]]) -> Column:
    """A map of the given label/value pairs in order, leaving out null values.

    Each pair is a one-entry map, or an empty one when the value is null, and
    the maps are concatenated; unlike a lambda filter (``map_filter`` or
    ``array_compact``) this is compiled with the rest of the projection.
    Labels are distinct, so no key repeats.
    """
    none = F.create_map().cast("map<string,string>")
    parts = [F.when(value.isNotNull(), F.create_map(F.lit(label), value)).otherwise(none) for label, value in pairs]
    return F.map_concat(*parts)


def empty_nutrition() -> Column:
    """The empty nutrition map of a product with no details."""
    return F.create_map().cast("map<string,string>")


def empty_allergies() -> Column:
    """The empty allergy map of a product with no details."""
    return F.create_map().cast("map<string,array<string>>")


def _name_in(names: tuple[str, ...]):
    return lambda e: e["name"].isin(*names)


# What is read of each ``additionalInformation`` element of a Billa body, in one pass over its fields.
BILLA_INFO_TYPE = """struct<foodInformation: struct<
    ingredientsText: string,
    allergyAdvice: array<struct<value1: string>>,
    calculatedNutrition: struct<
        headers: struct<per100Header: string>,
        data: array<struct<name: variant, valuePer100: variant>>>>>"""


def billa_body_parts(doc: Column) -> dict[str, Column]:
    """The plain reads of a Billa detail body, by name.

    None of them holds a lambda, so a projection of only these is compiled by
    whole-stage code generation; the list work that follows reads them as
    columns.
    """
    info = F.try_variant_get(doc, "$.additionalInformation", f"array<{BILLA_INFO_TYPE}>")
    other = F.try_variant_get(doc, "$.additionalInformation", "variant").isNotNull()
    return {
        "_info": info,
        # Something else than a list, an empty list, or a first element that is no object.
        "_bad_info": F.when(info.isNotNull(), F.get(info, F.lit(0)).isNull()).otherwise(other),
        "_top": F.coalesce(F.try_variant_get(doc, "$.allergens", "array<string>"), F.array().cast("array<string>")),
    }


def nutrient_entries(data: Column) -> Column:
    """Readable ``(name, value)`` entries of a Billa nutrient list, stripped.

    A value is readable when it is a plain decimal with a dot and its name is
    not empty.
    """
    entries = F.transform(
        data,
        lambda e: F.struct(
            strip(F.try_variant_get(e["name"], "$", "string")).alias("name"),
            strip(F.try_variant_get(e["valuePer100"], "$", "string")).alias("value"),
        ),
    )
    return F.filter(entries, lambda e: e["value"].rlike(PLAIN_DECIMAL) & (F.length(e["name"]) > 0))


def last_values(readable: Column) -> dict[str, Column]:
    """The number of each nutrient label: its last one among the ``readable`` entries."""
    last = lambda names: F.get(F.reverse(F.filter(readable, _name_in(names))), 0)
    return {label: last(names)["value"].cast("double") for names, label, _, _ in C.BILLA_NUTRIENTS}


def billa_lists(info: Column, top: Column) -> dict[str, Column]:
    """The list work on a Billa body: nutrient entries, wrong ones among them, and sorted, distinct allergens."""
    nutrition = F.get(info, F.lit(0))["foodInformation"]["calculatedNutrition"]
    wrong_type = lambda v: v.isNotNull() & ~J.is_string(v)
    nested = F.flatten(
        F.transform(
            F.coalesce(info, F.array().cast(f"array<{BILLA_INFO_TYPE}>")),
            lambda x: F.coalesce(x["foodInformation"]["allergyAdvice"]["value1"], F.array().cast("array<string>")),
        )
    )
    names = F.filter(F.concat(top, nested), lambda a: F.length(a) > 0)
    return {
        "_readable": nutrient_entries(nutrition["data"]),
        "_bad_entry": F.coalesce(
            F.exists(nutrition["data"], lambda e: wrong_type(e["name"]) | wrong_type(e["valuePer100"])), F.lit(False)
        ),
        "allergens": F.array_sort(F.array_distinct(F.transform(names, lambda a: capitalise(strip(a))))),
        "_header": F.coalesce(nutrition["headers"]["per100Header"], F.lit(C.BILLA_DEFAULT_BASIS)),
        "_ingredients_text": F.coalesce(F.get(info, F.lit(0))["foodInformation"]["ingredientsText"], F.lit("")),
    }


def _nutriments(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.product.nutriments", "map<string,variant>")


def off_body_parts(doc: Column) -> dict[str, Column]:
    """Nutrition map, ingredients, status and raw allergen fields of a barcode-database body.

    No lambdas: a projection of these is compiled by whole-stage code
    generation.  The allergen lists are built from the raw fields by
    :func:`off_allergen_lists`.
    """
    product = F.try_variant_get(doc, "$.product", "variant")
    nut = _nutriments(doc)

    def value(name: str) -> Column:
        return F.try_element_at(nut, F.lit(name))

    def non_numeric(v: Column) -> Column:
        return J.present(v) & ~J.is_number(v)

    kj_v = value(C.OFF_ENERGY_KJ_FIELDS[0])
    kj = J.number(kj_v)
    use_energy = kj.isNull() | (kj == 0)
    energy_v = value(C.OFF_ENERGY_KJ_FIELDS[1])
    kj_value = F.when(use_energy, J.number(energy_v)).otherwise(kj)
    error = non_numeric(kj_v) | (use_energy & non_numeric(energy_v))
    for name, _, _, _ in C.OFF_NUTRIENTS:
        error = error | non_numeric(value(name))
    basis_v = F.try_variant_get(product, "$.nutrition_data_per", "variant")
    basis = F.when(basis_v.isNull(), F.lit(C.OFF_DEFAULT_BASIS)).otherwise(
        F.nullif(F.try_variant_get(basis_v, "$", "string"), F.lit(""))
    )
    pairs = [(C.BASIS_KEY, basis), (C.ENERGY_KJ, _formatted(kj_value, "energy", " kJ"))]
    for name, label, style, unit in C.OFF_NUTRIENTS:
        pairs.append((label, _formatted(J.number(value(name)), style, unit)))
    empty = F.coalesce(F.size(nut) == 0, F.lit(True))
    nutrition = F.when(error, empty_nutrition()).when(empty, empty_nutrition()).otherwise(_map_without_nulls(pairs))

    texts = [F.try_variant_get(product, f"$.{f}", "string") for f in C.OFF_INGREDIENT_FIELDS]
    chosen = F.coalesce(*[F.when(F.length(t) > 0, t) for t in texts])
    cleaned = strip(F.regexp_replace(chosen, "<strong>|</strong>|<b>|</b>", ""))
    return {
        "nutrition": nutrition,
        "ingredients": F.nullif(cleaned, F.lit("")),
        "status": F.when(error, F.lit("error")).otherwise(F.lit("ok")),
        "found": F.coalesce(F.try_variant_get(doc, "$.status", "int") == 1, F.lit(False)),
        "_allergens_tags": F.try_variant_get(product, "$.allergens_tags", "array<string>"),
        "_allergens_text": F.try_variant_get(product, "$.allergens", "string"),
        "_traces_tags": F.try_variant_get(product, "$.traces_tags", "array<string>"),
    }


def off_allergen_lists(parts: dict[str, Column]) -> dict[str, Column]:
    """Sorted, distinct contains and may-contain lists from the raw allergen fields.

    Contains comes from the allergen tags, or from the free-text allergen
    string when the tags give nothing.
    """
    contains_tags = _tag_list(parts["_allergens_tags"])
    pieces = F.transform(
        F.split(F.translate(F.coalesce(parts["_allergens_text"], F.lit("")), ",", ";"), ";"), strip
    )
    pieces = F.filter(pieces, lambda p: F.length(p) > 0)
    from_text = F.filter(
        F.transform(
            pieces,
            lambda p: F.when(
                p.contains(":"), capitalise(strip(F.regexp_extract(p, r"^[^:]*:([\s\S]*)$", 1)))
            ).otherwise(capitalise(p)),
        ),
        lambda a: F.length(a) > 0,
    )
    contains = F.when(F.size(contains_tags) > 0, contains_tags).otherwise(from_text)
    may_contain = _tag_list(parts["_traces_tags"])
    return {
        "contains": F.array_sort(F.array_distinct(contains)),
        "may_contain": F.array_sort(F.array_distinct(may_contain)),
    }


OFF_FACT_COLUMNS = ("nutrition", "contains", "may_contain", "ingredients", "status", "found")


def _tag_list(tags: Column) -> Column:
    """Tags to names: after the first colon with hyphens as spaces, then capitalised."""
    tags = F.coalesce(tags, F.array().cast("array<string>"))
    named = F.transform(
        F.filter(tags, lambda t: F.length(t) > 0),
        lambda t: capitalise(
            F.when(t.contains(":"), F.translate(F.regexp_extract(t, r"^[^:]*:([\s\S]*)$", 1), "-", " "))
            .otherwise(t)
        ),
    )
    return named


def billa_facts(responses: DataFrame, resolved: DataFrame) -> DataFrame:
    """Billa detail facts per lookup key, for parsable successful responses.

    A nutrient value or name that is no string, or ``additionalInformation``
    that is no list of objects or an empty one, makes the record an error.
    """
    bodies = final_bodies(responses, resolved, C.BILLA).filter(F.col("doc").isNotNull())
    # Each step reads the previous one's columns more than once, so Catalyst
    # keeps the projections apart and nothing is worked out twice.
    parts = billa_body_parts(F.col("doc"))
    read = bodies.select("lookup_key", *[c.alias(name) for name, c in parts.items()])
    lists = billa_lists(F.col("_info"), F.col("_top"))
    listed = read.select("lookup_key", "_bad_info", *[c.alias(name) for name, c in lists.items()])
    valued = listed.select("*", *[c.alias(label) for label, c in last_values(F.col("_readable")).items()])
    texts = valued.select(
        "*",
        *[_formatted(F.col(f"`{label}`"), style, unit).alias(f"_{label}") for _, label, style, unit in C.BILLA_NUTRIENTS],
    )
    basis = strip(F.replace(F.col("_header"), F.lit("na "), F.lit("")))
    pairs = [(C.BASIS_KEY, basis), *[(label, F.col(f"`_{label}`")) for _, label, _, _ in C.BILLA_NUTRIENTS]]
    error = F.col("_bad_info") | F.col("_bad_entry")
    return texts.select(
        "lookup_key",
        F.when(error, empty_nutrition()).otherwise(_map_without_nulls(pairs)).alias("nutrition"),
        "allergens",
        strip(F.regexp_replace("_ingredients_text", "<strong>|</strong>", "")).alias("ingredients"),
        F.when(error, F.lit("error")).otherwise(F.lit("ok")).alias("status"),
    )


def off_facts(responses: DataFrame, resolved: DataFrame) -> DataFrame:
    """Barcode-database facts per lookup key, for parsable successful responses."""
    bodies = final_bodies(responses, resolved, C.OFF).filter(F.col("doc").isNotNull())
    parts = off_body_parts(F.col("doc"))
    # Compiled reads, then the list work: passing the reads through with "*"
    # refers to them twice, so Catalyst keeps the two projections apart.
    read = bodies.select("lookup_key", *[c.alias(name) for name, c in parts.items()])
    lists = off_allergen_lists({name: F.col(name) for name in parts})
    with_lists = read.select("*", *[c.alias(name) for name, c in lists.items()])
    return with_lists.select("lookup_key", *OFF_FACT_COLUMNS)


def billa_nutrition(responses: DataFrame) -> DataFrame:
    """Formatted Czech nutrient map of each Billa product, with its status."""
    facts = billa_facts(responses, resolve_attempts(responses))
    return facts.select("lookup_key", "nutrition", "status")


def billa_allergens(responses: DataFrame) -> DataFrame:
    """Sorted, distinct, capitalised allergens of each Billa product."""
    facts = billa_facts(responses, resolve_attempts(responses))
    return facts.select("lookup_key", "allergens")


def off_nutrition(responses: DataFrame) -> DataFrame:
    """Formatted Czech nutrient map of each barcode found in the database."""
    facts = off_facts(responses, resolve_attempts(responses)).filter(F.col("found"))
    return facts.select("lookup_key", "nutrition", "status")


def off_allergens(responses: DataFrame) -> DataFrame:
    """Contains and may-contain lists of each barcode found in the database."""
    facts = off_facts(responses, resolve_attempts(responses)).filter(F.col("found"))
    return facts.select("lookup_key", "contains", "may_contain")


def extract_ingredients(responses: DataFrame) -> DataFrame:
    """Ingredient text of every parsable successful response of both providers."""
    resolved = checkpointed(resolve_attempts(responses))
    billa = billa_facts(responses, resolved).select(F.lit(C.BILLA).alias("provider"), "lookup_key", "ingredients")
    off = off_facts(responses, resolved).filter(F.col("found"))
    off = off.select(F.lit(C.OFF).alias("provider"), "lookup_key", "ingredients")
    return off.unionByName(billa)


def format_quantities(responses: DataFrame) -> DataFrame:
    """Every numeric nutriment of the final barcode responses in the four display styles."""
    bodies = final_bodies(responses, resolve_attempts(responses), C.OFF).filter(F.col("doc").isNotNull())
    fields = bodies.select("lookup_key", F.explode(_nutriments(F.col("doc"))).alias("field", "v"))
    fields = fields.filter(J.is_number(F.col("v"))).withColumn("x", J.number(F.col("v")))
    return fields.select(
        "lookup_key",
        "field",
        *[fn(F.col("x")).alias(name) for name, fn in STYLES.items()],
    )
