"""Parse API page files into postings.

The operators take a DataFrame ``(file_name, landed_at, body)``, so they work the same way on a landing folder, a file
stream or pages archived in a table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylens.functions.text import empty_to_null, unslug
from vacancylens.schemas import POSTING_FIELDS, to_ddl
from vacancylens.session import ALLOW_DUPLICATE_JSON_KEYS

OK = "ok"
CORRUPT = "corrupt"
BAD_NAME = "bad_name"
IGNORED = "ignored"

# Page files are named COUNTRY_SLUG_pPAGE.json.
PAGE_NAME_FORMAT = "%s_%s_p%d.json"
PAGE_NAME_PATTERN = r"(?s)^([a-z]+)_(.+)_p([0-9]+)\.json\z"

_LINEAGE_COLUMNS = ("file_name", "pos", "country", "search_query")
_SALARY_FIELDS = ("salary_min", "salary_max")
_RAW_POSTING_TYPE = f"struct<{to_ddl(POSTING_FIELDS)}>".replace(
    "string", "variant"
).replace("double", "variant")


def with_file_lineage(files: DataFrame) -> DataFrame:
    """Add ``country``, ``search_query`` and ``page`` parsed from the file name, or nulls if the name is invalid."""
    return files.withColumns(
        {
            "country": _extract_file_name_part(1),
            "search_query": unslug(_extract_file_name_part(2)),
            "page": page_number(),
        }
    )


def page_number() -> Column:
    """Extract the page number from ``file_name``, or null if the name is invalid or the number overflows an int."""
    return _extract_file_name_part(3).try_cast("int")


def parse_pages(files: DataFrame) -> DataFrame:
    """Parse each body once and add the file's lineage, ``status``, ``n_results`` and ``source_total``.

    The status is 'ignored' if the name doesn't end in .json, 'bad_name' if it doesn't match the page name pattern,
    'corrupt' if the body isn't exactly one JSON object, and 'ok' otherwise. ``source_total`` is the API's estimated
    total result count for the search.

    Pages may contain duplicate JSON keys. Spark allows these only through a session config, read at execution time.
    ``build_session`` enables it; in other sessions this function enables it unless it is already set.
    """
    if files.sparkSession.conf.get(ALLOW_DUPLICATE_JSON_KEYS, None) is None:
        files.sparkSession.conf.set(ALLOW_DUPLICATE_JSON_KEYS, "true")
    pages = _with_parsed_json(with_file_lineage(files))
    page = F.try_variant_get("document", "$[0]", "struct<count: variant>")
    status = (
        F.when(~F.col("file_name").endswith(".json"), IGNORED)
        .when(F.col("country").isNull(), BAD_NAME)
        .when(
            page.isNotNull()
            & (F.try_variant_get("document", "$[1]", "bigint") == F.col("seal")),
            OK,
        )
        .otherwise(CORRUPT)
    )
    has_count = is_ok() & (F.schema_of_variant(page["count"]) == "BIGINT")
    metrics = {
        "n_results": F.when(
            is_ok(), F.coalesce(F.array_size(results_as("boolean")), F.lit(0))
        ),
        "source_total": F.when(has_count, page["count"].cast("bigint")),
    }
    return pages.withColumn("status", status).withColumns(metrics).drop("body", "seal")


def is_ok() -> Column:
    """Return a predicate that matches valid parsed pages."""
    return F.col("status") == OK


def results_as(element_type: str) -> Column:
    """Return a valid page's results as an array of ``element_type``. Only values that fail the cast become null."""
    return F.when(
        is_ok(), F.try_variant_get("document", "$[0].results", f"array<{element_type}>")
    )


def triage_pages(pages: DataFrame) -> DataFrame:
    """Return one row per file with its status, lineage and result count."""
    return pages.select(
        "file_name", "status", "country", "search_query", "page", "n_results"
    )


def split_corrupt_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split by ``status`` into valid rows and ``(file_name, reason)`` rows for rejected files."""
    return pages.filter(is_ok()), pages.filter(~is_ok()).select(
        "file_name", F.col("status").alias("reason")
    )


def page_records(pages: DataFrame) -> DataFrame:
    """Return one row per posting and one per rejected file in a single pass, distinguished by ``status``."""
    exploded_df = pages.select(
        "*", F.posexplode_outer(results_as(_RAW_POSTING_TYPE)).alias("pos", "posting")
    )
    fields = {"fetched_at": F.col("landed_at"), **_typed_fields(F.col("posting"))}
    records = exploded_df.filter(F.col("pos").isNotNull() | ~is_ok())
    return records.select(
        *_LINEAGE_COLUMNS,
        *[value.alias(name) for name, value in fields.items()],
        "status",
    )


def explode_results(pages: DataFrame) -> DataFrame:
    """Explode valid pages into the raw postings table: one nested posting per result, with lineage and fetch time."""
    return page_records(pages.filter(is_ok())).drop("status")


def unnest_postings(postings: DataFrame) -> DataFrame:
    """Flatten the company and location structs into top-level columns, leaving the raw values unchanged."""
    return postings.select(
        *_LINEAGE_COLUMNS,
        "id",
        "title",
        F.col("company.display_name").alias("company_name"),
        F.try_element_at("location.area", F.lit(-1)).alias("area_last"),
        F.col("location.display_name").alias("location_name"),
        "created",
        "description",
        *_SALARY_FIELDS,
        "salary_is_predicted",
        "contract_time",
        "redirect_url",
    )


def _typed_fields(posting: Column) -> dict[str, Column]:
    def build_struct(value: Column, *extra_fields: Column) -> Column:
        return F.when(
            value.isNotNull(),
            F.struct(
                *extra_fields,
                _variant_to_string(value["display_name"]).alias("display_name"),
            ),
        )

    return {name: _variant_to_string(posting[name]) for name in POSTING_FIELDS} | {
        "company": build_struct(posting["company"]),
        "location": build_struct(
            posting["location"],
            F.transform(posting["location"]["area"], _variant_to_string).alias("area"),
        ),
        # Accept only JSON numbers as salaries: to_json keeps the quotes around strings, so they fail the cast.
        **{
            name: F.to_json(posting[name]).try_cast("double") for name in _SALARY_FIELDS
        },
    }


def _variant_to_string(value: Column) -> Column:
    """Cast a variant to a string, keeping a trailing '.0'. Spark casts 10.0 to '10', which could make ids collide."""
    text = value.cast("string")
    needs_decimal_suffix = (
        F.schema_of_variant(value).endswith(",0)")
        & value.try_cast("bigint").isNotNull()
    )
    # schema_of_variant is slow, so short-circuit it. Numbers start with '-' or a digit, which sort before ':'.
    return F.when(
        (text < ":") & needs_decimal_suffix, F.concat(text, F.lit(".0"))
    ).otherwise(text)


def _extract_file_name_part(group: int) -> Column:
    return empty_to_null(F.regexp_extract("file_name", PAGE_NAME_PATTERN, group))


def _with_parsed_json(files: DataFrame) -> DataFrame:
    """Add ``document``, the JSON array ``[body, seal]`` as a variant, or null if parsing fails.

    Spark's parser stops after the first value and ignores trailing content. To detect this, a hash of the body
    (``seal``) is appended as a sentinel. It is the array's second element only if the body is exactly one JSON value.
    """
    wrapped_json = F.concat(
        F.lit("["), "body", F.lit(","), F.col("seal").cast("string"), F.lit("]")
    )
    document = F.when(F.col("country").isNotNull(), F.try_parse_json(wrapped_json))
    # The explode blocks predicate pushdown, so filters on status cannot cause the JSON to be parsed twice.
    return files.withColumn("seal", F.xxhash64("body")).withColumn(
        "document", F.explode(F.array(document))
    )
