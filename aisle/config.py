"""Retailer conventions and display constants used by the operators.

These values must match what the retailers publish and what the search page
shows, so they are stated once here.
"""

from __future__ import annotations

BILLA = "billa"
TESCO = "tesco"
OFF = "off"

# Product page URL prefixes of the two retailers.
BILLA_PRODUCT_URL = "https://shop.billa.test/produkt/"
TESCO_PRODUCT_URL = "https://nakup.tesco.test/groceries/cs-CZ/products/"

# Card requirements written into sale_requirement.
BILLA_CARD = "billa_card"
TESCO_CARD = "tesco_clubcard"
# First promotion attribute that marks a Clubcard price.
CLUBCARD_ATTRIBUTE = "CLUBCARD_PRICING"
# Text that marks a Clubcard promotion, and the pattern of a "was" price.
CLUBCARD_TEXT = "s Clubcard"
PERCENT_BEFORE = r"\d{1,3}%.*předtím"

# Category of a Billa item whose first parent category has no name.
UNKNOWN_CATEGORY = "Unknown Category"

# Menu order of the sources in a combined catalog: Tesco first, then Billa.
SOURCE_RANK = {TESCO: 0, BILLA: 1}

# Captures stop after this many pages per category.
PAGE_LIMIT = 500
# A Tesco page with a missing or zero page size is taken to hold this many.
TESCO_DEFAULT_PAGE_SIZE = 1000

# Search result page size.
PAGE_SIZE = 48

# Allergen kinds, in Czech: contains, may contain, free from.
CONTAINS = "Obsahuje"
MAY_CONTAIN = "Může obsahovat"
FREE_FROM = "Neobsahuje"
# English allergen kinds of older catalog writers and their Czech names.
KIND_NAMES = {"contains": CONTAINS, "may_contain": MAY_CONTAIN, "free_from": FREE_FROM}
# Display class of each allergen kind; any other kind is shown as "contains".
KIND_CLASSES = {CONTAINS: "contains", MAY_CONTAIN: "trace", FREE_FROM: "safe"}

# Nutrition map key that holds the basis (such as "100g"), not a nutrient.
BASIS_KEY = "Výživové údaje na"

# Czech nutrient labels.
ENERGY_KJ = "Energetická hodnota kJ"
ENERGY_KCAL = "Energetická hodnota kcal"
FAT = "Tuky"
SATURATES = "z toho nasycené mastné kyseliny"
CARBS = "Sacharidy"
SUGARS = "z toho cukry"
PROTEIN = "Bílkoviny"
SALT = "Sůl"
FIBRE = "Vláknina"

# English nutrition keys of older catalog writers and their Czech labels.
ENGLISH_NUTRIENTS = {
    "energy_kj": ENERGY_KJ,
    "energy_kcal": ENERGY_KCAL,
    "fat": FAT,
    "saturates": SATURATES,
    "carbohydrates": CARBS,
    "sugars": SUGARS,
    "protein": PROTEIN,
    "salt": SALT,
    "fiber": FIBRE,
}
# The English key of older writers that holds the basis.
ENGLISH_BASIS_KEY = "per_serving"

# Display labels of the nutrition table: the English keys above plus sodium.
DISPLAY_LABELS = {**ENGLISH_NUTRIENTS, "sodium": "Sodík"}

# Billa detail nutrient names, their output label and display style.
BILLA_NUTRIENTS = [
    (("KJ", "Energetická hodnota (kJ)"), ENERGY_KJ, "energy", " kJ"),
    (("Kcal", "Energetická hodnota (kcal)"), ENERGY_KCAL, "energy", " kcal"),
    (("Tuky", "Tuky (g)"), FAT, "one_dp", " g"),
    (("Z toho nasycené mastné kyseliny",), SATURATES, "short", " g"),
    (("Sacharidy", "Sacharidy (g)"), CARBS, "one_dp", " g"),
    (("Z toho cukry",), SUGARS, "one_dp", " g"),
    (("Bílkoviny", "Bílkoviny (g)"), PROTEIN, "short", " g"),
    (("Sůl", "Sůl (g)"), SALT, "two_dp", " g"),
]
# Default Billa basis header; every "na " is removed from it.
BILLA_DEFAULT_BASIS = "na 100g"

# Barcode-database per-100 g fields, their output label and display style.
OFF_NUTRIENTS = [
    ("energy-kcal_100g", ENERGY_KCAL, "energy", " kcal"),
    ("fat_100g", FAT, "one_dp", " g"),
    ("saturated-fat_100g", SATURATES, "one_dp", " g"),
    ("carbohydrates_100g", CARBS, "one_dp", " g"),
    ("sugars_100g", SUGARS, "one_dp", " g"),
    ("proteins_100g", PROTEIN, "one_dp", " g"),
    ("salt_100g", SALT, "two_dp", " g"),
    ("fiber_100g", FIBRE, "one_dp", " g"),
]
OFF_ENERGY_KJ_FIELDS = ("energy-kj_100g", "energy_100g")
OFF_DEFAULT_BASIS = "100g"
# Ingredient text fields of the barcode database, in order of preference.
OFF_INGREDIENT_FIELDS = (
    "ingredients_text_cs",
    "ingredients_text_sk",
    "ingredients_text_en",
    "ingredients_text",
)

# Sort names of the search page and the nutrition keys each one reads, in order.
NUTRIENT_SORT_ALIASES = {
    "energy": ("Energetická hodnota kcal", "Energetická hodnota (kcal)", "Energy kcal"),
    "fat": ("Tuky", "Tuky (g)", "Fat"),
    "carbs": ("Sacharidy", "Sacharidy (g)", "Carbohydrates"),
    "sugar": ("z toho cukry", "Z toho cukry", " z toho cukry (g)", "Sugar"),
    "protein": ("Bílkoviny", "Bílkoviny (g)", "Protein"),
    "salt": ("Sůl", "Sůl (g)", "Salt"),
}

# Accordion panel keywords of product HTML pages.
DESCRIPTION_PANEL = "Popis produktu"
DESCRIPTION_HEADING = "Popis"
COMPOSITION_PANEL = "Složení"
INGREDIENTS_HEADING = "Ingredience"
ALLERGENS_HEADING = "Informace o alergenech"
# Prefixes removed from the allergen text of a product page.
ALLERGEN_TEXT_PREFIXES = ("Obsahuj: ", "Obsahuje:")
# Script tag types that carry a product page's JSON cache, in order of preference.
CACHE_SCRIPT_TYPES = ("asparagus-data", "application/discover+json")
CACHE_KEY_PREFIX = "ProductType:"

# Attempts of a detail look-up: retry after these statuses, or after an error
# text with these words when there is no status.
RETRY_STATUSES = (429, 503)
RETRY_WORDS = ("429", "503", "rate", "too many")
MAX_ATTEMPTS = 10
LISTING_ATTEMPTS = 5
MAX_DELAY_S = 60.0

# Labels of the offer summary.
NO_PRICE_LABEL = "—"
CURRENCY_LABEL = " Kč"
UNNAMED = "Unnamed"
OTHER_CATEGORY = "Other"
