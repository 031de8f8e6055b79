"""Contact-record queries: lookups, normalization, grouping, ordering and the
file and database round trips of the ``people`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.casts import integer_or_null
from corvid.operators import profile
from corvid.operators.aggregates import user_aggregate
from corvid.operators.joins import lookup_join
from corvid.operators.ranking import with_positions
from corvid.session import new_work_dir
from corvid.sources.readers import read_csv, read_jdbc, read_json
from corvid.sources.sinks import write_csv, write_jdbc, write_json
from corvid.sources.tables import SCHEMAS, read_table

PEOPLE_COLUMNS = ["id", "name", "surname", "age", "country", "local_phone", "phone_code"]


def people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "people")


def age_years(col: str = "age"):
    """The integer in the trimmed age text; empty, 'n/a' and other text give NULL."""
    return integer_or_null(col, "int")


def phone_prefix_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calling code of the country (exact match) in front of the local phone number."""
    codes = read_table(spark, tables_dir, "calling_codes")
    joined = lookup_join(people(spark, tables_dir), codes, "country", "prefix")
    phone = F.when(F.col("local_phone").isNotNull(), F.concat(F.coalesce("prefix", F.lit("")), "local_phone"))
    return joined.select("id", "name", "surname", "country", phone.alias("phone"))


def normalize_contacts(df: DataFrame) -> DataFrame:
    """Upper-case names; one phone number from the code's digits and the local
    number without whitespace; the two phone inputs removed."""
    digits = F.regexp_extract("phone_code", r"[0-9]+", 0)
    local = F.regexp_replace("local_phone", r"(?U)\s+", "")
    return df.select(
        "id",
        F.upper("name").alias("name"),
        F.upper("surname").alias("surname"),
        "age",
        "country",
        F.concat_ws("", digits, local).alias("phone_number"),
    )


def contacts_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_contacts(people(spark, tables_dir))


def derive_age_flag(spark: SparkSession, tables_dir: str, threshold: int = 30) -> DataFrame:
    """All people columns plus ``age_over_30``: age (as a number) above the threshold."""
    return people(spark, tables_dir).withColumn(f"age_over_{threshold}", age_years() > threshold)


def group_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people(spark, tables_dir).groupBy("country").agg(F.avg(age_years()).alias("average_age"))


def grouped_udaf_mean_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean age per country through a user-defined aggregate; the result equals :func:`group_avg`."""
    return user_aggregate(
        people(spark, tables_dir).select("country", age_years().cast("double").alias("age")),
        "country",
        "age",
        partial=lambda ages: (ages.sum(), ages.count()),
        merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
        finish=lambda state: state[0] / state[1] if state[1] else None,
        name="average_age",
    )


def group_collect_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people(spark, tables_dir).groupBy("country").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("surname")).alias("surnames")
    )


def group_collect_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people(spark, tables_dir).groupBy("country").agg(
        F.sort_array(F.collect_set("surname")).alias("surnames")
    )


def sort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People by country (NULL first), then age descending as a number (NULL last), then id."""
    df = people(spark, tables_dir).withColumn("_age", age_years())
    order = [F.col("country").asc_nulls_first(), F.col("_age").desc_nulls_last(), F.col("id").asc()]
    return with_positions(df, order).select(*PEOPLE_COLUMNS, "position")


def sort_nulls_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = people(spark, tables_dir).select("id", age_years().alias("age"))
    return with_positions(df, [F.col("age").asc_nulls_first(), F.col("id").asc()]).select("id", "age", "position")


def select_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = people(spark, tables_dir)
    return df.select(
        F.col("id").alias("person_id"),
        F.col("name").alias("given_name"),
        F.col("surname").alias("family_name"),
        F.concat("name", F.lit(" "), "surname").alias("full_name"),
        "country",
    )


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.distinct_counts(people(spark, tables_dir)).select("column", "distinct_values")


def temp_view_sql(spark: SparkSession, tables_dir: str, view: str = "contacts") -> DataFrame:
    """Register the people as a named view and query it by SQL (names resolve case-insensitively)."""
    people(spark, tables_dir).createOrReplaceTempView(view)
    if view not in [t.name for t in spark.catalog.listTables()]:
        raise RuntimeError(f"view {view} is not listed in the catalog")
    return spark.sql(
        f"""
        SELECT ID AS id, Name AS name, a AS age, a + 1 AS age_next_year
        FROM (SELECT *, CASE WHEN trim(AGE) RLIKE '^[+-]?[0-9]+$' THEN try_cast(trim(AGE) AS INT) END AS a
              FROM {view.upper()})
        WHERE a > :min_age
        """,
        args={"min_age": 30},
    )


def csv_round_trip(spark: SparkSession, tables_dir: str, single_file: bool = False) -> DataFrame:
    """Write people as header CSV (overwriting) and read them back with the people schema."""
    out = new_work_dir(spark, "people_csv")
    write_csv(people(spark, tables_dir), out, mode="overwrite", single_file=single_file)
    return read_csv(spark, out, header=True, schema=SCHEMAS["people"], enforce_header=True, multi_line=True)


def scan_csv_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read one header CSV export without a header, with a header, and with inferred types."""
    out = new_work_dir(spark, "people_csv_modes")
    write_csv(people(spark, tables_dir), out, mode="overwrite", single_file=True)
    modes = {
        "no_header": read_csv(spark, out, header=False),
        "header": read_csv(spark, out, header=True),
        "infer": read_csv(spark, out, header=True, infer_schema=True),
    }
    parts = []
    for mode, df in modes.items():
        names = [f.name for f in df.schema.fields]
        types = [f.dataType.simpleString() for f in df.schema.fields]
        parts.append(df.agg(
            F.lit(mode).alias("mode"),
            F.count(F.lit(1)).alias("rows"),
            F.array(*[F.lit(n) for n in names]).alias("names"),
            F.array(*[F.lit(t) for t in types]).alias("types"),
        ))
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


def json_round_trip(spark: SparkSession, tables_dir: str, single_file: bool = False) -> DataFrame:
    out = new_work_dir(spark, "people_json")
    write_json(people(spark, tables_dir), out, mode="overwrite", single_file=single_file)
    return read_json(spark, out).select(*PEOPLE_COLUMNS)


def jdbc_round_trip(spark: SparkSession, tables_dir: str, url: str, table: str = "PEOPLE") -> DataFrame:
    """Overwrite a database table with the people and read it back by parallel id ranges.

    ``url`` names a database that every executor can reach.
    """
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"} if url.startswith("jdbc:derby:") else {}
    write_jdbc(people(spark, tables_dir), url, table, mode="overwrite", properties=props)
    back = read_jdbc(spark, url, table, partition_column="id", num_partitions=4, properties=props)
    lower = {c.lower(): c for c in back.columns}
    return back.select(*[F.col(lower[c]).alias(c) for c in PEOPLE_COLUMNS]).withColumn("id", F.col("id").cast("bigint"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).

_AGE = "CASE WHEN regexp_full_match(trim(age), '[+-]?[0-9]+') THEN TRY_CAST(trim(age) AS INTEGER) END"

PHONE_PREFIX_LOOKUP_SQL = """
SELECT p.id, p.name, p.surname, p.country,
       CASE WHEN p.local_phone IS NOT NULL THEN coalesce(c.prefix, '') || p.local_phone END AS phone
FROM people p LEFT JOIN calling_codes c ON c.country = p.country
"""

SELECT_RENAME_SQL = """
SELECT id AS person_id, name AS given_name, surname AS family_name, name || ' ' || surname AS full_name, country
FROM people
"""

DERIVE_AGE_FLAG_SQL = f"SELECT *, {_AGE} > 30 AS age_over_30 FROM people"

GROUP_AVG_SQL = f"SELECT country, avg({_AGE}) AS average_age FROM people GROUP BY country"

GROUP_COLLECT_LIST_SQL = "SELECT country, count(*) AS n, list_sort(list(surname)) AS surnames FROM people GROUP BY country"

GROUP_COLLECT_SET_SQL = "SELECT country, list_sort(list(DISTINCT surname)) AS surnames FROM people GROUP BY country"

SORT_NULLS_FIRST_SQL = f"""
SELECT id, age, row_number() OVER (ORDER BY age ASC NULLS FIRST, id) AS position
FROM (SELECT id, {_AGE} AS age FROM people) t
"""

SORT_ROWS_SQL = f"""
SELECT id, name, surname, age, country, local_phone, phone_code,
       row_number() OVER (ORDER BY country ASC NULLS FIRST, {_AGE} DESC NULLS LAST, id) AS position
FROM people
"""

TEMP_VIEW_SQL_SQL = f"""
SELECT id, name, a AS age, a + 1 AS age_next_year FROM (SELECT *, {_AGE} AS a FROM people) t WHERE a > 30
"""

DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM people"
    for c in PEOPLE_COLUMNS
)

# A round trip through a file or database returns the people unchanged.
PEOPLE_ROUND_TRIP_SQL = "SELECT id, name, surname, age, country, local_phone, phone_code FROM people"

# Spark's upper case follows full Unicode case mapping ('ß' becomes 'SS'); DuckDB maps 'ß' to 'ẞ'.
CONTACTS_NORMALIZE_SQL = r"""
SELECT id, replace(upper(name), 'ẞ', 'SS') AS name, replace(upper(surname), 'ẞ', 'SS') AS surname, age, country,
       concat_ws('', regexp_extract(phone_code, '[0-9]+'), regexp_replace(local_phone, '\s+', '', 'g')) AS phone_number
FROM people
"""
