"""Expected field and column names, defined independently of the library so that tests catch errors in its lists."""

# Synonyms for each field, highest priority first.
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

# Infobox keys for alternate and foreign-language titles.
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

# Metadata export columns in CSV order, followed by the subset that contains list literals.
METADATA_COLUMNS = (
    "adult",
    "belongs_to_collection",
    "budget",
    "genres",
    "id",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "tagline",
    "title",
    "video",
    "vote_average",
    "vote_count",
)
LIST_LITERAL_COLUMNS = (
    "belongs_to_collection",
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
)

# Catalog columns in schema order.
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
