"""An incrementally loaded star schema for BI tools, with stable surrogate keys."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylens.operators.bridge import join_skills_jobs
from vacancylens.operators.joins import join_null_safe
from vacancylens.operators.materialize import broadcast_if_small, checkpoint
from vacancylens.operators.ordering import with_sort_position_distributed
from vacancylens.plans.parallel import run_concurrently
from vacancylens.schemas import JOBS, select_fields
from vacancylens.sources.files import join_path
from vacancylens.sources.versioned import VersionedTable

# Natural key columns for each dimension. The last column holds the member's name.
DIMENSIONS = {
    "company": ("company",),
    "place": ("country", "city"),
    "skill": ("skill",),
}

_MEASURES = select_fields(
    JOBS,
    (
        "created",
        "salary_eur",
        "salary_is_predicted",
        "contract_time",
        "is_junior",
        "is_remote",
    ),
)
_FACT_SCHEMA = {
    "id": "string",
    "company_key": "bigint",
    "place_key": "bigint",
    **_MEASURES,
}
_BRIDGE_SCHEMA = {"id": "string", "skill_key": "bigint"}


class ReferentialIntegrityError(RuntimeError):
    """Raised when a fact or bridge row references a key that is missing from its dimension."""


class StarSchema:
    """A posting fact table, a posting-skill bridge and the three ``DIMENSIONS``, as versioned tables in a folder.

    Dimensions are append-only, and null is treated as a regular member. Dimensions are committed before the rows that
    reference them, so an interrupted load leaves no orphaned foreign keys and can be completed by rerunning it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.facts = VersionedTable(
            spark, join_path(folder, "fact_posting"), _FACT_SCHEMA, ["id"]
        )
        self.bridge = VersionedTable(
            spark,
            join_path(folder, "bridge_skill"),
            _BRIDGE_SCHEMA,
            list(_BRIDGE_SCHEMA),
        )
        self.dimensions = {}
        for name, natural_key in DIMENSIONS.items():
            schema = {
                f"{name}_key": "bigint",
                **dict.fromkeys(natural_key, "string"),
                "first_load": "int",
            }
            self.dimensions[name] = VersionedTable(
                spark, join_path(folder, f"dim_{name}"), schema, [f"{name}_key"]
            )

    def load(self, jobs: DataFrame, job_skills: DataFrame, number: int) -> None:
        """Upsert each posting's fact row and replace its skills. New members get ``number`` as their ``first_load``."""
        postings = checkpoint(
            jobs.select("id", "company", "country", "city", *_MEASURES)
        )
        posting_skills = checkpoint(
            join_skills_jobs(job_skills, postings, ()).toDF("id", "skill").distinct()
        )
        sources = {"company": postings, "place": postings, "skill": posting_skills}
        run_concurrently(
            self.spark,
            [
                partial(self._add_members, name, df, number)
                for name, df in sources.items()
            ],
        )

        incoming = self._with_key(posting_skills, "skill").select(*_BRIDGE_SCHEMA)
        stale = (
            self.bridge.read()
            .join(postings, "id", "left_semi")
            .join(incoming, list(_BRIDGE_SCHEMA), "left_anti")
        )
        run_concurrently(
            self.spark,
            [
                partial(
                    self.facts.merge,
                    self._with_key(self._with_key(postings, "company"), "place"),
                ),
                partial(self.bridge.merge, incoming, deletes=stale),
            ],
        )
        self.check_keys()

    def members(self) -> DataFrame:
        """Return ``(dimension, country, name, member_key, first_load)`` for all members as of this call."""
        return reduce(
            DataFrame.union,
            [
                table.read().select(
                    F.lit(name).alias("dimension"),
                    (
                        F.col("country")
                        if name == "place"
                        else F.lit(None).cast("string")
                    ).alias("country"),
                    F.col(DIMENSIONS[name][-1]).alias("name"),
                    F.col(f"{name}_key").alias("member_key"),
                    "first_load",
                )
                for name, table in self.dimensions.items()
            ],
        )

    def key_usage(self) -> DataFrame:
        """Return ``(dimension, member_key, n_postings)`` for every key referenced by a fact or bridge row."""
        foreign_keys = F.create_map(
            F.lit("company"), "company_key", F.lit("place"), "place_key"
        )
        references = self.facts.read().select(
            F.explode(foreign_keys).alias("dimension", "member_key")
        )
        references = references.union(
            self.bridge.read().select(F.lit("skill"), "skill_key")
        )
        return references.groupBy("dimension", "member_key").agg(
            F.count("*").alias("n_postings")
        )

    def check_keys(self) -> None:
        """Raise ``ReferentialIntegrityError`` if any foreign key has no matching dimension row."""
        if (
            orphan := self.key_usage()
            .join(self.members(), ["dimension", "member_key"], "left_anti")
            .first()
        ):
            raise ReferentialIntegrityError(
                f"the dimension {orphan.dimension} has no member {orphan.member_key}"
            )

    def _add_members(self, dimension: str, df: DataFrame, number: int) -> None:
        """Insert new members, assigning surrogate keys after the current maximum in natural key order."""
        table = self.dimensions[dimension]
        natural_key = DIMENSIONS[dimension]
        surrogate_key = f"{dimension}_key"
        existing = table.read()
        new_members = join_null_safe(
            df.select(*natural_key).distinct(), existing, natural_key, "left_anti"
        )
        numbered = with_sort_position_distributed(new_members, *natural_key)
        max_key = F.coalesce(existing.agg(F.max(surrogate_key)).scalar(), F.lit(0))
        table.merge(
            numbered.withColumns(
                {
                    surrogate_key: max_key + F.col("sort_pos"),
                    "first_load": F.lit(number),
                }
            )
        )

    def _with_key(self, df: DataFrame, dimension: str) -> DataFrame:
        members = broadcast_if_small(
            self.dimensions[dimension].read().drop("first_load")
        )
        return join_null_safe(df, members, DIMENSIONS[dimension], "left")
