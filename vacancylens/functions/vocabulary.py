"""Built-in keywords and skill labels. Spellings are matched as whole words, ignoring case."""

# Title keywords that indicate an entry-level position.
JUNIOR_TERMS = (
    "junior",
    "intern",
    "graduate",
    "entry",
    "trainee",
    "stage",
    "werkstudent",
    "praktik",
    "stagista",
    "becario",
)

# Keywords anywhere in an advert that indicate remote or hybrid work. French adverts often omit one or both accents.
REMOTE_TERMS = (
    "remote",
    "hybrid",
    "smart working",
    "home office",
    "télétravail",
    "téletravail",
    "telétravail",
    "teletravail",
    "teletrabajo",
)

# Tool and language labels mapped to their spellings. "~" matches one optional hyphen or whitespace character.
SKILL_SPELLINGS = {
    "sql": ("sql", "postgresql", "postgres", "mysql", "tsql"),
    "python": ("python",),
    "power bi": ("power~bi",),
    "tableau": ("tableau",),
    "excel": ("excel",),
    "sas": ("sas",),
    "looker": ("looker",),
    "qlik": ("qlik",),
    "dax": ("dax",),
    "snowflake": ("snowflake",),
    "bigquery": ("big~query",),
    "aws": ("aws",),
    "azure": ("azure",),
    "gcp": ("gcp",),
    "spark": ("spark",),
    "pandas": ("pandas",),
    "git": ("git",),
    "powerpoint": ("power~point",),
    "vba": ("vba",),
    "google sheets": ("google sheets",),
    "matplotlib": ("matplotlib",),
    "numpy": ("numpy",),
    "english": ("english",),
    "italian": ("italian",),
}

# Labels that need a case-sensitive regex. A standalone R counts as the language only before a context keyword, before
# list punctuation, or directly after list punctuation. Starting with a literal R lets the search skip other characters.
SKILL_PATTERNS = {
    "r": (
        r"(?U)R(?:"
        r"(?<!\wR)\s+(?:programming|language|studio|stats|shiny)\b"
        r"|(?<![a-zA-Z]R)\s?[,/).]"
        r"|(?<=[,/(]R)(?![a-zA-Z])"
        r")"
    ),
}

# Labels for spoken languages rather than tools.
LANGUAGE_LABELS = ("english", "italian")
