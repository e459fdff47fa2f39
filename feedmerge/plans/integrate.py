"""The integration job: five phases from the raw supplier feed to a merged master.

1. ``listings``   - pivot the attribute-per-row feed into one row per listing;
2. ``normalized`` - translate colours through the code table, clean brands;
3. ``extracted``  - split the consumption text into value and unit;
4. ``conformed``  - rename, pad and order columns to the target schema;
5. ``merged``     - merge into the cleaned master: insert, retain, match.

The whole job runs as Spark jobs over DataFrames; nothing but counts and the
field map (a schema description) reaches the driver. Each phase output is a
stage table (see :mod:`feedmerge.sources.stages`): a restarted job skips the
phases that completed, and the merged table is published only when complete.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from feedmerge.operators.audit import merge_counts, stage_counts_table
from feedmerge.operators.conform import FieldMapping, clean_strings, conform_to_schema, field_mappings
from feedmerge.operators.master import clean_master
from feedmerge.operators.merge import merge_into_target
from feedmerge.operators.normalize import code_table, extract_quantity, normalize_values
from feedmerge.operators.reshape import pivot_attributes
from feedmerge.session import new_work_dir, reuse
from feedmerge.sources.stages import StageStore
from feedmerge.sources.delimited import scan_code_table, scan_feed_files
from feedmerge.sources.tables import (
    read_color_codes,
    read_feed,
    read_field_map,
    read_master_table,
)
from feedmerge.spec import CAR_LISTINGS, FeedSpec

PHASES = ("listings", "normalized", "extracted", "conformed", "merged")


class PhaseError(RuntimeError):
    """A phase failed; the phases after it did not run."""

    def __init__(self, phase: str, cause: BaseException):
        super().__init__(f"phase {phase!r} failed: {cause}")
        self.phase = phase


# ---------------------------------------------------------------- phases


def feed_to_listings(feed: DataFrame, spec: FeedSpec = CAR_LISTINGS) -> DataFrame:
    """Phase one: one row per listing, one column per declared attribute, each the
    earliest non-NULL value by (sent_at, file_name, line_no)."""
    return pivot_attributes(
        feed,
        spec.entity_columns,
        spec.name_column,
        spec.value_column,
        spec.attributes,
        spec.order_columns,
    )


def normalize_listings(listings: DataFrame, codes: DataFrame, spec: FeedSpec = CAR_LISTINGS) -> DataFrame:
    """Phase two: colour through the code table (first word, exact), brand cleaned."""
    return normalize_values(listings, code_table(codes), spec)


def extract_consumption(normalized: DataFrame, spec: FeedSpec = CAR_LISTINGS) -> DataFrame:
    """Phase three: append the consumption value and relabelled unit."""
    return extract_quantity(normalized, spec)


def conform_listings(extracted: DataFrame, mappings: list[FieldMapping]) -> DataFrame:
    """Phase four: the target columns in field-map order."""
    return conform_to_schema(extracted, mappings)


def prepare_master(master: DataFrame, spec: FeedSpec = CAR_LISTINGS) -> DataFrame:
    """The master's target columns, bound by name, with year and month cleaned."""
    return clean_master(master.select(*spec.target_columns), spec.decimal_suffix_columns)


def merge_into_master(conformed: DataFrame, master: DataFrame, spec: FeedSpec = CAR_LISTINGS) -> DataFrame:
    """Phase five: merge conformed listings into a prepared master."""
    return merge_into_target(
        conformed.select(*spec.target_columns),
        master.select(*spec.target_columns),
        spec.match_keys,
        spec.fill_column,
        spec.sentinel,
    )


# ---------------------------------------------------------------- the job


@dataclass
class FeedInputs:
    """The four inputs of one integration run."""

    feed: DataFrame
    codes: DataFrame
    field_map: DataFrame
    master: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> FeedInputs:
        return cls(
            read_feed(spark, tables_dir),
            read_color_codes(spark, tables_dir),
            read_field_map(spark, tables_dir),
            read_master_table(spark, tables_dir),
        )

    @classmethod
    def from_files(
        cls, spark: SparkSession, feed_files: str, code_file: str, field_map: DataFrame, master: DataFrame,
        supplier: str | None = None,
    ) -> FeedInputs:
        """JSON Lines feed files and a ``;``-separated colour code table as delivered;
        ``supplier`` names the sender where the lines don't."""
        return cls(scan_feed_files(spark, feed_files, supplier), scan_code_table(spark, code_file), field_map, master)


@dataclass
class IntegrationResult:
    merged: DataFrame
    stage_counts: DataFrame
    stages: dict[str, DataFrame] = field(default_factory=dict)


class IntegrationJob:
    """Runs the five phases in order, persisting each output under ``work_dir``.

    ``clean_between_phases`` strips white space and turns empty strings into
    NULL right after phase one and right after phase four, as stage files in
    delimited text would; it changes matching, so it is part of the job.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        spec: FeedSpec = CAR_LISTINGS,
        clean_between_phases: bool = True,
    ):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.spec = spec
        self.clean = clean_between_phases
        self.store = StageStore(spark, f"{self.work_dir}/stages")

    def _phase(self, name: str, build) -> DataFrame:
        try:
            return self.store.materialize(name, build())
        except PhaseError:
            raise
        except Exception as e:
            raise PhaseError(name, e) from e

    def run(self, inputs: FeedInputs) -> IntegrationResult:
        spec = self.spec
        maybe_clean = clean_strings if self.clean else (lambda d: d)

        listings = self._phase("listings", lambda: maybe_clean(feed_to_listings(inputs.feed, spec)))
        normalized = self._phase(
            "normalized", lambda: normalize_listings(listings, inputs.codes, spec)
        )
        extracted = self._phase("extracted", lambda: extract_consumption(normalized, spec))
        conformed = self._phase(
            "conformed",
            lambda: maybe_clean(conform_listings(extracted, field_mappings(inputs.field_map))),
        )
        master = self._phase("master", lambda: prepare_master(inputs.master, spec))
        merged = self._phase("merged", lambda: merge_into_master(conformed, master, spec))

        stages = {
            "listings": listings,
            "normalized": normalized,
            "extracted": extracted,
            "conformed": conformed,
            "master": master,
            "merged": merged,
        }
        counts = [("feed", inputs.feed.count(), len(inputs.feed.columns))]
        counts += [(name, df.count(), len(df.columns)) for name, df in stages.items()]
        counts_df = self.store.materialize(
            "stage_counts", stage_counts_table(self.spark, counts)
        )
        return IntegrationResult(merged, counts_df, stages)


def run_integration(
    spark: SparkSession,
    inputs: FeedInputs,
    job: str = "integrate_feed",
    spec: FeedSpec = CAR_LISTINGS,
) -> IntegrationResult:
    """Run the job in a fresh folder under the session's checkpoint root."""
    return IntegrationJob(spark, new_work_dir(spark, job), spec).run(inputs)


def conform_cleaned(
    listings: DataFrame, codes: DataFrame, field_map: DataFrame, keep: tuple[str, ...] = (), spec: FeedSpec = CAR_LISTINGS
) -> DataFrame:
    """Phases two to four on ``listings``, with the cleaning that the whole job does between
    phases. Columns of ``keep`` follow the target columns; texts among them are cleaned too."""
    extracted = extract_consumption(normalize_listings(clean_strings(listings), codes, spec), spec)
    conformed = clean_strings(conform_to_schema(extracted, field_mappings(field_map), keep))
    return conformed.withColumnsRenamed({f"__keep_{k}": k for k in keep})


def stored_listings(feed: DataFrame, spec: FeedSpec = CAR_LISTINGS) -> DataFrame:
    """Phase one, written as a table. Otherwise Spark moves later filters on the listing's
    columns before the pivot, and cleans these columns in every feed row to do so."""
    return _single_stage(feed.sparkSession, "listings", feed_to_listings(feed, spec))


def conformed_rows(inputs: FeedInputs, keep: tuple[str, ...] = (), spec: FeedSpec = CAR_LISTINGS) -> DataFrame:
    """Phases one to four as inside the whole job (with the stage cleaning).
    Columns of ``keep`` (for example supplier and listing_id) are carried along
    after the target columns, for reports."""
    return conform_cleaned(stored_listings(inputs.feed, spec), inputs.codes, inputs.field_map, keep, spec)


# ------------------------------------------------- queries over table folders


def integrate_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job on the tables in ``tables_dir``: the merged master."""
    return run_integration(spark, FeedInputs.from_tables(spark, tables_dir)).merged


def integration_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns into and out of each phase of the whole job."""
    return run_integration(spark, FeedInputs.from_tables(spark, tables_dir), "stage_counts").stage_counts


def merge_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many merged rows were inserted, retained and matched."""
    merged = run_integration(spark, FeedInputs.from_tables(spark, tables_dir), "merge_action_counts").merged
    return merge_counts(merged)


def _single_stage(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    return StageStore(spark, new_work_dir(spark, job)).materialize(job, df)


def listings_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phase one alone, written as a stage table."""
    return _single_stage(spark, "listings", feed_to_listings(read_feed(spark, tables_dir)))


def normalized_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phases one and two without cleaning between them, written as a stage table."""
    listings = feed_to_listings(read_feed(spark, tables_dir))
    return _single_stage(
        spark, "normalized", normalize_listings(listings, read_color_codes(spark, tables_dir))
    )


def _extracted(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings = feed_to_listings(read_feed(spark, tables_dir))
    return extract_consumption(normalize_listings(listings, read_color_codes(spark, tables_dir)))


def extracted_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phases one to three without cleaning, written as a stage table."""
    return _single_stage(spark, "extracted", _extracted(spark, tables_dir))


def conformed_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phases one to four without cleaning, written as a stage table."""
    mappings = field_mappings(read_field_map(spark, tables_dir))
    return _single_stage(spark, "conformed", conform_listings(_extracted(spark, tables_dir), mappings))


def merged_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phases one to five without cleaning between phases; a new merged table."""
    mappings = field_mappings(read_field_map(spark, tables_dir))
    # The merge reads the conformed rows in three branches: compute them once.
    conformed = reuse(conform_listings(_extracted(spark, tables_dir), mappings))
    master = prepare_master(read_master_table(spark, tables_dir))
    return _single_stage(spark, "merged", merge_into_master(conformed, master))


# ------------------------------------------------------- reference SQL (DuckDB)

_ATTRS = list(CAR_LISTINGS.attributes)
_ENTITY = ", ".join(CAR_LISTINGS.entity_columns)
_TARGET = ", ".join(CAR_LISTINGS.target_columns)

# Phase one: earliest non-NULL value per declared attribute.
FEED_TO_LISTINGS_SQL = (
    f"SELECT {_ENTITY}, "
    + ", ".join(
        f"first(attribute_value ORDER BY sent_at, file_name, line_no) "
        f"FILTER (WHERE attribute_name = '{a}' AND attribute_value IS NOT NULL) AS {a}"
        for a in _ATTRS
    )
    + f" FROM supplier_feed GROUP BY {_ENTITY}"
)


def _clean(c: str) -> str:
    return f"nullif(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '')"


def _initcap(c: str) -> str:
    return (
        f"array_to_string(list_transform(string_split(lower({c}), ' '), "
        f"lambda w: upper(w[1]) || w[2:]), ' ')"
    )


def _brand(c: str) -> str:
    x = _initcap(f"trim({c})")
    x = f"replace(replace({x}, 'Bmw', 'BMW'), 'Vw', 'VW')"
    return f"regexp_replace({x}, '(?i)mercedes-benz', 'Mercedes Benz', 'g')"


def _normalize_sql(listings: str) -> str:
    others = [a for a in _ATTRS if a != "BodyColorText"]
    return (
        f"SELECT l.supplier, l.listing_id, {_brand('l.make_text')} AS make_text, l.model_text, "
        f"l.model_type_text, l.type_name, l.type_name_full, "
        + ", ".join(f"l.{a}" for a in others)
        + ", c.english AS color "
        f"FROM {listings} l LEFT JOIN color_codes c "
        f"ON c.german = split_part(l.BodyColorText, ' ', 1)"
    )


def _extract_sql(normalized: str) -> str:
    return (
        f"SELECT *, split_part(ConsumptionTotalText, ' ', 1) AS \"extracted-value-ConsumptionTotalText\", "
        f"replace(replace(split_part(ConsumptionTotalText, ' ', -1), '/100', '_'), 'km', 'km_consumption') "
        f"AS \"extracted-unit-ConsumptionTotalText\" FROM {normalized}"
    )


def _conform_sql(extracted: str, keep: tuple[str, ...] = ()) -> str:
    extra = "".join(f", {k}" for k in keep)
    return (
        "SELECT BodyTypeText AS carType, color, ConditionTypeText AS condition, "
        "NULL::VARCHAR AS currency, TransmissionTypeText AS drive, City AS city, "
        "NULL::VARCHAR AS country, make_text AS make, FirstRegYear AS manufacture_year, "
        "Km AS mileage, NULL::VARCHAR AS mileage_unit, model_text AS model, "
        "type_name AS model_variant, NULL::VARCHAR AS price_on_request, NULL::VARCHAR AS type, "
        "NULL::VARCHAR AS zip, FirstRegMonth AS manufacture_month, "
        f"\"extracted-unit-ConsumptionTotalText\" AS fuel_consumption_unit{extra} FROM {extracted}"
    )


_MASTER_CLEAN_SQL = (
    "SELECT carType, color, condition, currency, drive, city, country, make, "
    "regexp_replace(manufacture_year, '^(-?[0-9]+)\\.0+$', '\\1') AS manufacture_year, "
    "mileage, mileage_unit, model, model_variant, price_on_request, type, zip, "
    "regexp_replace(manufacture_month, '^(-?[0-9]+)\\.0+$', '\\1') AS manufacture_month, "
    "fuel_consumption_unit FROM master_listings"
)

_KEYS = ["color", "city", "make", "manufacture_year", "manufacture_month"]
_ON = " AND ".join(f"s.{k} = t.{k}" for k in _KEYS)
_T_COLS = ", ".join(
    "CASE WHEN t.mileage = '0.0' THEN s.mileage ELSE t.mileage END AS mileage" if c == "mileage" else f"t.{c}"
    for c in _TARGET.split(", ")
)


def _merge_sql(src: str, tgt: str) -> str:
    return (
        f"SELECT DISTINCT {_TARGET}, 'insert' AS action FROM {src} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {tgt} t WHERE {_ON}) "
        f"UNION ALL SELECT DISTINCT {_TARGET}, 'retain' AS action FROM {tgt} t "
        f"WHERE NOT EXISTS (SELECT 1 FROM {src} s WHERE {_ON}) "
        f"UNION ALL SELECT DISTINCT {_T_COLS}, 'match' AS action FROM {tgt} t JOIN {src} s ON {_ON}"
    )


def _clean_all(rel: str, columns: list[str]) -> str:
    return "SELECT " + ", ".join(f"{_clean(c)} AS {c}" for c in columns) + f" FROM {rel}"


_LISTING_COLS = _ENTITY.split(", ") + _ATTRS

NORMALIZE_LISTINGS_SQL = f"WITH l AS ({FEED_TO_LISTINGS_SQL}) " + _normalize_sql("l")
EXTRACT_CONSUMPTION_SQL = f"WITH l AS ({FEED_TO_LISTINGS_SQL}), n AS ({_normalize_sql('l')}) " + _extract_sql("n")
CONFORM_LISTINGS_SQL = (
    f"WITH l AS ({FEED_TO_LISTINGS_SQL}), n AS ({_normalize_sql('l')}), e AS ({_extract_sql('n')}) "
    + _conform_sql("e")
)
MERGE_INTO_MASTER_SQL = (
    f"WITH l AS ({FEED_TO_LISTINGS_SQL}), n AS ({_normalize_sql('l')}), e AS ({_extract_sql('n')}), "
    f"src AS ({_conform_sql('e')}), tgt AS ({_MASTER_CLEAN_SQL}) " + _merge_sql("src", "tgt")
)

# The whole job, with the stage-file cleaning after phases one and four.
CONFORMED_CLEAN_CTES = (
    f"l0 AS ({FEED_TO_LISTINGS_SQL}), l AS ({_clean_all('l0', _LISTING_COLS)}), "
    f"n AS ({_normalize_sql('l')}), e AS ({_extract_sql('n')}), c0 AS ({_conform_sql('e')}), "
    f"src AS ({_clean_all('c0', _TARGET.split(', '))}), tgt AS ({_MASTER_CLEAN_SQL})"
)
INTEGRATE_FEED_SQL = f"WITH {CONFORMED_CLEAN_CTES} " + _merge_sql("src", "tgt")

MERGE_ACTION_COUNTS_SQL = (
    f"WITH {CONFORMED_CLEAN_CTES}, m AS ({_merge_sql('src', 'tgt')}), "
    "a(action) AS (VALUES ('insert'), ('retain'), ('match')) "
    "SELECT a.action, count(m.action)::BIGINT AS n_rows FROM a LEFT JOIN m ON m.action = a.action "
    "GROUP BY a.action"
)

STAGE_COUNTS_SQL = (
    f"WITH {CONFORMED_CLEAN_CTES}, m AS ({_merge_sql('src', 'tgt')}) "
    "SELECT 'feed' AS stage, (SELECT count(*) FROM supplier_feed)::BIGINT AS n_rows, 13 AS n_columns "
    "UNION ALL SELECT 'listings', (SELECT count(*) FROM l), 16 "
    "UNION ALL SELECT 'normalized', (SELECT count(*) FROM n), 16 "
    "UNION ALL SELECT 'extracted', (SELECT count(*) FROM e), 18 "
    "UNION ALL SELECT 'conformed', (SELECT count(*) FROM src), 18 "
    "UNION ALL SELECT 'master', (SELECT count(*) FROM master_listings), 18 "
    "UNION ALL SELECT 'merged', (SELECT count(*) FROM m), 19"
)


def conformed_clean_ctes(keep: tuple[str, ...] = ()) -> str:
    """CTEs up to the cleaned conformed rows (``src``) and cleaned master
    (``tgt``); ``src`` carries the ``keep`` listing columns after the target."""
    return (
        f"l0 AS ({FEED_TO_LISTINGS_SQL}), l AS ({_clean_all('l0', _LISTING_COLS)}), "
        f"n AS ({_normalize_sql('l')}), e AS ({_extract_sql('n')}), "
        f"c0 AS ({_conform_sql('e', keep)}), "
        f"src AS ({_clean_all('c0', _TARGET.split(', ') + list(keep))}), tgt AS ({_MASTER_CLEAN_SQL})"
    )


# The same phases over any ``l0`` of listings, keeping supplier and listing_id as delivered.
CONFORMED_BY_LISTING_CTES = (
    f"l AS (SELECT supplier, listing_id, {', '.join(f'{_clean(c)} AS {c}' for c in _LISTING_COLS[2:])} FROM l0), "
    f"n AS ({_normalize_sql('l')}), e AS ({_extract_sql('n')}), "
    f"c0 AS ({_conform_sql('e', ('supplier', 'listing_id'))}), "
    f"src AS (SELECT supplier, listing_id, {', '.join(f'{_clean(c)} AS {c}' for c in _TARGET.split(', '))} FROM c0)"
)
