"""Market profile: the vocabularies, thresholds and snapshot year every job shares.

All defaults describe one city's apartment market. A profile is frozen so it can be
passed to executors and used as a cache key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The eight official city districts, tested in this order as case-sensitive substrings.
DISTRICTS = (
    "Алатауский",
    "Алмалинский",
    "Ауэзовский",
    "Бостандыкский",
    "Жетысуский",
    "Медеуский",
    "Наурызбайский",
    "Турксибский",
)
DISTRICT_SUFFIX = " р-н"
OTHER_DISTRICT = "Прочее"

# Canonical house types, in match order (descriptions and detail pages).
HOUSE_TYPES = (
    "монолитный",
    "кирпичный",
    "панельный",
    "блочный",
    "каркасно-камышитовый",
    "каркасный",
    "иное",
)

# The three central districts whose rank the market report quotes.
CENTRAL_DISTRICTS = ("Алмалинский", "Медеуский", "Бостандыкский")

# Unit-price tertile labels and area quartile labels, lowest first.
PRICE_TIER_LABELS = ("Недорогой сегмент", "Средний сегмент", "Премиум сегмент")
AREA_BAND_LABELS = ("Маленькая", "Ниже средней", "Выше средней", "Большая")

# Construction eras: (lower bound inclusive, label); years below the first bound are "до 2000".
BUILD_YEAR_ERAS = (
    (2000, "2000–2009"),
    (2010, "2010–2015"),
    (2016, "2016–2019"),
    (2020, "2020–2023"),
    (2024, "2024 и новее"),
)
BUILD_YEAR_BEFORE = "до 2000"
BUILD_YEAR_UNKNOWN = "Не указан"

# Market segment names and codes.
SEGMENT_NEW = "Новостройка"
SEGMENT_SECONDARY = "Вторичка"

# Floor levels, and building types by number of floors (module and notebook wordings).
FLOOR_FIRST, FLOOR_MIDDLE, FLOOR_LAST = "First", "Middle", "Last"
BUILDING_LOW = "Khrushchevka (≤5 floors)"
BUILDING_MID = "Mid-rise (6-11 floors)"
BUILDING_HIGH = "Modern High-rise (12+ floors)"
BUILDING_CLASS_LOW = "≤5 эт. (хрущёвка)"
BUILDING_CLASS_MID = "6–11 эт."
BUILDING_CLASS_HIGH = "≥12 эт. (высотка)"
BUILDING_CLASS_UNKNOWN = "неизвестно"

# Grouping labels for rare house types and bathrooms.
NOT_SPECIFIED = "Не указано"
RARE_HOUSE_TYPE = "Прочее / редкий тип"
RARE_BATHROOM = "Прочее"

# Fill values.
UNKNOWN_ADDRESS = "Неизвестный"

# Spellings of a true flag after trimming and lower-casing.
TRUE_SPELLINGS = ("true", "1", "yes", "1.0")

# Texts that mean "no value" in a text fact after trimming (exact case).
TEXT_NULL_TOKENS = ("", "nan", "None")

# Canonical bathroom values.
BATHROOM_TWO_PLUS = "2 санузла и более"
BATHROOM_COMBINED = "совмещенный"
BATHROOM_SEPARATE = "раздельный"

# Detail-page labels (lower-cased) and the fact each one fills.
DETAIL_LABELS = (
    ("год постройки", "build_year"),
    ("жилой комплекс", "residential_complex"),
    ("тип дома", "house_type"),
    ("высота потолков", "ceiling_height"),
    ("санузел", "bathroom"),
    ("застройщик", "developer"),
)
FACT_COLUMNS = (
    "build_year",
    "residential_complex",
    "house_type",
    "ceiling_height",
    "bathroom",
    "developer",
)

# Site origin used to make card links absolute.
SITE_ORIGIN = "https://dom.example"


@dataclass(frozen=True)
class MarketProfile:
    """Parameters of the cleaning and analysis jobs.

    ``as_of_year`` is the snapshot year; build years after ``as_of_year + 5`` are implausible.
    """

    as_of_year: int = 2026
    min_build_year: int = 1900
    future_years: int = 5
    min_ceiling: float = 1.5
    max_ceiling: float = 6.0
    min_area: float = 10.0
    max_price: int = 1_000_000_000
    trim_low: float = 0.01
    trim_high: float = 0.99
    small_input_rows: int = 500
    house_type_min_count: int = 8
    house_type_min_share: float = 0.01
    bathroom_min_count: int = 10
    bathroom_min_share: float = 0.015
    site_origin: str = SITE_ORIGIN
    districts: tuple = field(default=DISTRICTS)

    @property
    def max_build_year(self) -> int:
        return self.as_of_year + self.future_years


DEFAULT_PROFILE = MarketProfile()
