"""Business rules shared by the film jobs: field mappings, source precedence and the catalog schema."""

from reelwright.operators.joins import PrecedenceRule

# A scraped page is a film if it has a director and an IMDb link, and is not a series.
CREDITED_PAGE_FILTER = {"any_of": ("Director", "Directed by"), "all_of": ("imdb_link",)}
FILM_PAGE_FILTER = {**CREDITED_PAGE_FILTER, "none_of": ("No. of episodes",)}

# Matches the title id in an IMDb link. Longer ids are truncated to seven digits.
TITLE_ID_PATTERN = r"tt\d{7}"

# Keys that hold a film's alternate and foreign titles. One key appears with both a hyphen and an en dash.
ALTERNATE_TITLE_KEYS = (
    "Also known as",
    "Arabic",
    "Cantonese",
    "Chinese",
    "French",
    "Hangul",
    "Hebrew",
    "Hepburn",
    "Japanese",
    "Literally",
    "Mandarin",
    "McCune-Reischauer",
    "McCune–Reischauer",
    "Original title",
    "Polish",
    "Revised Romanization",
    "Romanized",
    "Russian",
    "Simplified",
    "Traditional",
    "Yiddish",
)

# Synonymous keys for each field, highest priority first. The last one is the canonical key.
FIELD_SYNONYMS = {
    "writers": (
        "Written by",
        "Story by",
        "Screenplay by",
        "Screen story by",
        "Adaptation by",
        "Writer(s)",
    ),
    "release_text": ("Released", "Release Date", "Original release", "Release date"),
    "composers": ("Theme music composer", "Music by", "Composer(s)"),
    "producers": ("Producer", "Produced by", "Producer(s)"),
    "companies": (
        "Productioncompany ",
        "Productioncompanies ",
        "Production company(s)",
    ),
    "country": ("Country of origin", "Country"),
    "director": ("Directed by", "Director"),
    "distributor": ("Distributed by", "Distributor"),
    "editors": ("Edited by", "Editor(s)"),
    "running_text": ("Length", "Running time"),
}

# Source keys for every field used to build a cleaned page.
FIELD_KEYS = {
    **FIELD_SYNONYMS,
    "starring": ("Starring",),
    "cinematography": ("Cinematography",),
    "based_on": ("Based on",),
    "languages": ("Language",),
    "box_office_text": ("Box office",),
    "budget_text": ("Budget",),
    "imdb_link": ("imdb_link",),
    "url": ("url",),
    "title": ("title",),
}

# Boolean literals used in the metadata, and the target types of the columns that must be cast.
TRUE, FALSE = "True", "False"
METADATA_TYPES = {
    "id": "bigint",
    "budget": "bigint",
    "revenue": "double",
    "runtime": "double",
    "popularity": "double",
    "vote_average": "double",
    "vote_count": "bigint",
    "release_date": "date",
}

# The metadata takes precedence when the sources conflict, but it uses 0 as a sentinel for unknown measures.
SOURCE_SUFFIXES = ("_wiki", "_kaggle")
PRECEDENCE_RULES = (
    PrecedenceRule("title", "title_kaggle", "title_wiki"),
    PrecedenceRule("runtime", "runtime", "running_time", fill_zeros=True),
    PrecedenceRule("budget", "budget_kaggle", "budget_wiki", fill_zeros=True),
    PrecedenceRule("revenue", "revenue", "box_office", fill_zeros=True),
    PrecedenceRule("release_date", "release_date_kaggle", "release_date_wiki"),
    PrecedenceRule("original_language", "original_language", "languages"),
    PrecedenceRule("production_companies", "production_companies", "companies"),
)
MEASURE_RULES = tuple(rule for rule in PRECEDENCE_RULES if rule.fill_zeros)

# A joined row with both release dates in these ranges is a false match: the page links to the wrong title.
FALSE_MATCH_DATE_RANGES = {
    "release_date_wiki": ("1996-01-01", None),
    "release_date_kaggle": (None, "1965-01-01"),
}

# Columns of the catalog table, in output order.
CATALOG_COLUMNS = (
    "imdb_id",
    "kaggle_id",
    "title",
    "original_title",
    "tagline",
    "belongs_to_collection",
    "wikipedia_url",
    "imdb_link",
    "runtime",
    "budget",
    "revenue",
    "release_date",
    "popularity",
    "vote_average",
    "vote_count",
    "genres",
    "original_language",
    "overview",
    "spoken_languages",
    "country",
    "production_companies",
    "production_countries",
    "distributor",
    "producers",
    "director",
    "starring",
    "cinematography",
    "editors",
    "writers",
    "composers",
    "based_on",
)

# Ratings use half-star increments.
RATING_LEVELS = tuple(half_stars / 2 for half_stars in range(1, 11))
LOWEST_RATING = RATING_LEVELS[0]
HIGHEST_RATING = RATING_LEVELS[-1]
