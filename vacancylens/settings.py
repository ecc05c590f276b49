"""Default settings for the market study. Every function that uses one also accepts it as a parameter."""

# Markets and phrases to search, and the pagination limits of the postings API.
COUNTRY_NAMES = {
    "it": "italy",
    "de": "germany",
    "nl": "netherlands",
    "fr": "france",
    "es": "spain",
    "gb": "britain",
}
COUNTRIES = tuple(COUNTRY_NAMES)
PHRASES = ("data analyst", "business analyst")
MAX_PAGES = 20
PAGE_SIZE = 50

# Euros per unit of local currency, fixed to keep loads reproducible. Other markets pay in euros.
FIXED_EUR_RATES = {"gb": 1.17}

# The market covered by the single-country reports.
FOCUS_COUNTRY = "it"

# Minimum number of postings required to compute a skill's salary premium.
MIN_SKILL_POSTINGS = 50

# Minimum percentage of postings with a salary for salary results to be considered reliable.
MIN_SALARY_COVERAGE_PCT = 20

# Annual euro salaries outside this range are day rates, zeros or typos, and are excluded from model training.
PLAUSIBLE_SALARY_EUR = (10_000, 500_000)
