"""Every analysis as a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the Parquet tables ``od_main``, ``rac`` and
``landed_lines``.  Most functions return a lazy DataFrame.  Jobs whose purpose
includes writing output (keyed text, typed tables, quarantine, streams) run
when called, write under a fresh folder inside ``spark.checkpoint.dir`` and
return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commutelens.bands import AGE, DEFAULT_COUNTY, SALARY
from commutelens.functions.text import geocode_length as _geocode_length
from commutelens.functions.text import is_header as _is_header
from commutelens.functions.text import split_fields as _split_fields
from commutelens.operators import blocks as _blocks
from commutelens.operators import filters as _filters
from commutelens.operators import projections as _proj
from commutelens.operators import totals as _totals
from commutelens.plans import block_sizes as _block_sizes
from commutelens.plans import changes as _changes
from commutelens.plans import commuting as _commuting
from commutelens.plans import commuting_core as _core
from commutelens.plans import commuting_drivers as _drivers
from commutelens.plans import county_flows as _county_flows
from commutelens.plans import coverage as _coverage
from commutelens.plans import deliveries as _deliveries
from commutelens.plans import demographics as _demo
from commutelens.plans import employers as _employers
from commutelens.plans import geocode_repair as _repair
from commutelens.plans import jobs as _jobs
from commutelens.plans import quality as _quality
from commutelens.plans import redeliveries as _redeliveries
from commutelens.plans import tracts as _tracts
from commutelens.session import new_work_dir
from commutelens.sources import lines as _lines
from commutelens.sources.keyed_text import write_keyed_text as _write_keyed_text
from commutelens.sources.tables import (
    read_deliveries,
    read_landed_lines,
    read_od_main,
    read_rac,
    table_path,
)
from commutelens.streaming import landing as _landing
from commutelens.streaming import passed_once as _passed_once
from commutelens.streaming import running as _running


def _od(spark, data_dir):
    return read_od_main(spark, data_dir)


def _rac(spark, data_dir):
    return read_rac(spark, data_dir)


def _landed(spark, data_dir):
    return read_landed_lines(spark, data_dir)


# --- commuter shares --------------------------------------------------------

def age_share_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all residents per age band working outside their home tract."""
    return _commuting.commuter_share_global(_od(spark, data_dir), _rac(spark, data_dir), AGE)


def salary_share_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all residents per earnings band working outside their home tract."""
    return _commuting.commuter_share_global(_od(spark, data_dir), _rac(spark, data_dir), SALARY)


def age_share_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age-band commuter share over blocks with a residence row and two records."""
    return _commuting.commuter_share_matched(_od(spark, data_dir), _rac(spark, data_dir), AGE)


def salary_share_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earnings-band commuter share over blocks with a residence row and two records."""
    return _commuting.commuter_share_matched(_od(spark, data_dir), _rac(spark, data_dir), SALARY)


def all_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global and matched shares of both dimensions side by side."""
    return _commuting.all_band_shares(_od(spark, data_dir), _rac(spark, data_dir))


def commuter_share_by_createdate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global and matched shares of the rows of each createdate."""
    return _commuting.all_band_shares(_od(spark, data_dir), _rac(spark, data_dir), keys=["createdate"])


def yearly_share_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """County shares in the tables and in the later delivered lines."""
    return _changes.yearly_share_change(_od(spark, data_dir), _rac(spark, data_dir), _landed(spark, data_dir))


def share_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched age shares as one record in band order."""
    return _commuting.share_vector(age_share_matched(spark, data_dir), AGE)


def df_age_commuter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global age shares as one record ``share_1..share_3``."""
    return _commuting.shares_from_tables(_od(spark, data_dir), _rac(spark, data_dir), AGE)


def df_salary_commuter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global earnings shares as one record ``share_1..share_3``."""
    return _commuting.shares_from_tables(_od(spark, data_dir), _rac(spark, data_dir), SALARY)


def rdd_age_commuter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global age shares computed from raw delivered lines."""
    return _jobs.raw_line_shares(_landed(spark, data_dir), AGE)


def rdd_salary_commuter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global earnings shares computed from raw delivered lines."""
    return _jobs.raw_line_shares(_landed(spark, data_dir), SALARY)


def county_commuter_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global shares of all six bands per home county."""
    return _commuting.county_commuter_share(_od(spark, data_dir), _rac(spark, data_dir))


def tract_share_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched age shares per home tract."""
    return _commuting.tract_share_matched(_od(spark, data_dir), _rac(spark, data_dir), AGE)


def salary_tract_share_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched earnings shares per home tract."""
    return _commuting.tract_share_matched(_od(spark, data_dir), _rac(spark, data_dir), SALARY)


def county_share_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched shares of all six bands per home county."""
    return _commuting.county_share_matched(_od(spark, data_dir), _rac(spark, data_dir))


def share_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of nation, states, counties and tracts in one result."""
    return _commuting.share_levels(_od(spark, data_dir), _rac(spark, data_dir))


def commuting_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How age, pay, gender and education go with the share of commuters."""
    return _drivers.fit_commuting(_drivers.trait_observations(_od(spark, data_dir), _rac(spark, data_dir)))


def employer_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home tracts that supply most workers of every county's largest employers."""
    return _employers.employer_catchments(_od(spark, data_dir))


# --- block-level steps ------------------------------------------------------

def tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow and residence rows stacked with a source tag (age bands)."""
    return _proj.tagged_union(_od(spark, data_dir), _rac(spark, data_dir), AGE)


def select_side(spark: SparkSession, data_dir: str, side: str = "rac") -> DataFrame:
    """Rows of one source from the tagged relation."""
    return _filters.select_side(tagged_union(spark, data_dir), side)


def block_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per home block across both tables."""
    return _blocks.block_record_count(_od(spark, data_dir), _rac(spark, data_dir))


def complete_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home blocks with more than one record."""
    return _blocks.complete_blocks(_od(spark, data_dir), _rac(spark, data_dir))


def block_commuters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per home block: flow rows and age counts of flows leaving the tract."""
    return _blocks.block_commuters(_od(spark, data_dir), AGE)


def block_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per home block: greatest complete age row and number of complete rows."""
    return _blocks.block_residents(_rac(spark, data_dir), AGE)


def join_home_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picked residents and commuting flows per home block with a residence row."""
    return _blocks.join_home_block(_od(spark, data_dir), _rac(spark, data_dir), AGE)


def band_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-block commuters and residents rolled up to age bands."""
    return _totals.band_rollup(join_home_block(spark, data_dir), AGE)


def pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table-wide commuter and resident age sums in one record."""
    return _totals.pair_totals(_od(spark, data_dir), _rac(spark, data_dir), AGE)


def band_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table-wide residence age sums."""
    return _totals.band_totals(_rac(spark, data_dir), AGE)


def unmatched_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home blocks present in only one table."""
    return _blocks.unmatched_blocks(_od(spark, data_dir), _rac(spark, data_dir))


# --- residents by gender ----------------------------------------------------

def county_gender(spark: SparkSession, data_dir: str, county: str = DEFAULT_COUNTY) -> DataFrame:
    """Male and female residents of one county and their ratio."""
    return _demo.county_gender(_rac(spark, data_dir), county)


def gender_all_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Male and female residents and ratio for every county."""
    return _demo.gender_all_counties(_rac(spark, data_dir))


def state_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Male and female residents and ratio for every state."""
    return _demo.state_gender(_rac(spark, data_dir))


def county_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Male and female sums per county prefix over every row."""
    return _demo.county_sums(_rac(spark, data_dir))


def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Male-to-female ratio of every residence row, null for a zero divisor."""
    return _demo.row_ratio(_rac(spark, data_dir))


def counts_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residence rows with both gender counts present."""
    return _filters.counts_present(_rac(spark, data_dir))


def in_county(spark: SparkSession, data_dir: str, county: str = DEFAULT_COUNTY) -> DataFrame:
    """Residence rows of one county."""
    return _filters.in_county(_rac(spark, data_dir), county)


# --- projections and filters of the typed tables ----------------------------

def bands_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks and age counts of every flow under plain names."""
    return _proj.bands_by_name(_od(spark, data_dir), AGE)


def with_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home and work tracts of every flow next to its age counts."""
    return _proj.with_tracts(_od(spark, data_dir), AGE)


def unpivot_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three labelled age rows per residence row."""
    return _proj.unpivot_bands(_rac(spark, data_dir), AGE)


def tract_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census tract of every home block of the flow table."""
    return _proj.tract_codes(_od(spark, data_dir))


def county_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """County of every home block of the residence table."""
    return _proj.county_codes(_rac(spark, data_dir))


def valid_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows whose work block has the full block length."""
    return _filters.valid_geocode(_od(spark, data_dir))


def cross_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows leaving their home tract."""
    return _filters.cross_tract(_od(spark, data_dir))


# --- coverage and data quality ----------------------------------------------

def approx_distinct_home_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct home blocks per home county."""
    return _coverage.approx_distinct_home_blocks(_od(spark, data_dir))


def county_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workers from each home county to each work county."""
    return _coverage.county_flow_matrix(_od(spark, data_dir))


def top_work_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty work blocks employing the most workers."""
    return _coverage.top_work_blocks(_od(spark, data_dir), 20)


def flow_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workers per band by how far they commute (tract, county, state)."""
    return _coverage.flow_distance_bands(_od(spark, data_dir))


def duplicate_rac_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residence blocks delivered more than once."""
    return _quality.duplicate_rac_report(_rac(spark, data_dir))


def reissued_rac_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last version of residence blocks delivered more than once."""
    return _quality.reissued_rac_changes(_rac(spark, data_dir))


def input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines counted by first defect, or ok."""
    return _quality.input_audit(_landed(spark, data_dir))


def audit_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit statuses counted per delivered file."""
    return _quality.audit_by_file(_landed(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine and the clean lines; return the quarantine."""
    work = new_work_dir(spark, "quarantine_bad_lines")
    _quality.write_quarantine(_landed(spark, data_dir), work)
    return _quality.read_quarantine(spark, work)


def inconsistent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose bands or genders don't add up to their total."""
    return _deliveries.inconsistent_counts(_landed(spark, data_dir))


# --- tracts -----------------------------------------------------------------

def tract_inflow_outflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workers who stay in, leave and come into every tract."""
    return _tracts.tract_inflow_outflow(_od(spark, data_dir))


def commuting_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracts grouped around the employment centres they commute to."""
    return _tracts.commuting_zones(_od(spark, data_dir), new_work_dir(spark, "commuting_zones"))


def commuting_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep every tract lies inside the commuting network."""
    return _core.commuting_core(_od(spark, data_dir), new_work_dir(spark, "commuting_core"))


def block_size_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary of block sizes per county; return median and 90 % point."""
    work = new_work_dir(spark, "block_size_spread")
    _block_sizes.summarise_block_sizes(_rac(spark, data_dir)).write.parquet(work)
    return _block_sizes.block_size_spread(spark.read.parquet(work))


def repair_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both tables with repaired codes; return what became of damaged ones."""
    return _repair.write_repaired_tables(_od(spark, data_dir), _rac(spark, data_dir), new_work_dir(spark, "repair_geocodes"))


# --- flows with their residents ---------------------------------------------

def flow_residence_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flow with the residence count in force when it was recorded."""
    return _county_flows.flow_residence_version(_od(spark, data_dir), _rac(spark, data_dir))


def balanced_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """County flows scaled to all residents and to each work county's share."""
    work = new_work_dir(spark, "balanced_flow_matrix")
    return _county_flows.balanced_flow_matrix(_od(spark, data_dir), _rac(spark, data_dir), work)


# --- deliveries -------------------------------------------------------------

def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit statuses per logged delivery, lost and unlogged ones included."""
    return _redeliveries.delivery_audit(_landed(spark, data_dir), read_deliveries(spark, data_dir))


def redelivery_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines kept, added and removed by every delivery that replaces another."""
    work = new_work_dir(spark, "redelivery_difference")
    return _redeliveries.redelivery_difference(_landed(spark, data_dir), read_deliveries(spark, data_dir), work)


def merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current flow and residence tables; return their lines."""
    work = new_work_dir(spark, "merge_deliveries")
    _deliveries.merge_deliveries(_landed(spark, data_dir), work)
    sides = [_lines.read_typed_table(spark, work, name).select(
        "line_id", F.lit(side).alias("side"), "h_geocode", F.nullif("createdate", F.lit("")).alias("createdate"))
        for name, side in (("flows", "od"), ("residences", "rac"))]
    return sides[0].union(sides[1])


def load_residences_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables read by header names; return the residences."""
    work = new_work_dir(spark, "load_by_header")
    _deliveries.load_by_header(_landed(spark, data_dir), work)
    return spark.read.parquet(f"{work}/residences")


def export_state_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one set of files per state; return their rows and workers."""
    work = new_work_dir(spark, "export_state_files")
    return _deliveries.export_state_files(_od(spark, data_dir), _rac(spark, data_dir), work)


# --- raw lines --------------------------------------------------------------

def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line as landed."""
    return _landed(spark, data_dir).select("line_id", "file_name", "line_no", "value")


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow files read as header CSV, thirteen text columns."""
    lines = _landed(spark, data_dir).where(F.col("file_name").startswith("od_"))
    return _lines.scan_csv(lines)


def route_by_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow or residence side of every line wide enough for either."""
    return _lines.route_by_width(_landed(spark, data_dir)).select("line_id", "side")


def drop_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not headers."""
    return _lines.drop_headers(_landed(spark, data_dir)).select("line_id", "value")


def min_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines wide enough to hold the gender counts."""
    return _lines.min_width(_landed(spark, data_dir)).select("line_id", "n_fields")


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line split into its comma-separated fields."""
    return _landed(spark, data_dir).select("line_id", _split_fields("value").alias("fields"))


def field_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field count, home block and age counts of every line."""
    return _lines.field_access(_landed(spark, data_dir), AGE)


def is_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header flag of every line."""
    return _landed(spark, data_dir).select("line_id", _is_header("value").alias("is_header"))


def geocode_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of the leading geocode field of every line."""
    return _landed(spark, data_dir).select("line_id", _geocode_length("value").alias("n_chars"))


def to_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and earnings counts of every 13-field line as integers."""
    return _lines.to_count_fields(_landed(spark, data_dir))


def bands_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks and age counts picked by position from raw lines."""
    return _lines.bands_by_position(_landed(spark, data_dir), AGE)


def load_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed flow, residence and quarantine tables; return the flows."""
    work = new_work_dir(spark, "load_typed_tables")
    _lines.write_typed_tables(_landed(spark, data_dir), work)
    return _lines.read_typed_table(spark, work, "flows")


# --- keyed text jobs --------------------------------------------------------

def write_keyed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write matched earnings shares as keyed text; return the written lines."""
    work = new_work_dir(spark, "write_keyed_text")
    result = salary_share_matched(spark, data_dir)
    _write_keyed_text(result, "band", ["commuters", "total", "share"], work)
    return spark.read.text(work).withColumnRenamed("value", "line")


def gender_ratio_job(spark: SparkSession, data_dir: str, county: str = DEFAULT_COUNTY) -> DataFrame:
    """County gender totals from raw lines, published as keyed text."""
    work = new_work_dir(spark, "gender_ratio_job")
    result = _jobs.gender_ratio_job(_landed(spark, data_dir), county)
    return _jobs.publish_keyed_text(result, "label", ["male", "female"], work)


def age_commuter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched age shares from raw lines, published as keyed text."""
    work = new_work_dir(spark, "age_commuter_job")
    result = _jobs.commuter_job(_landed(spark, data_dir), AGE)
    return _jobs.publish_keyed_text(result, "label", ["commuters", "total", "share"], work)


def salary_commuter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched earnings shares from raw lines, published as keyed text."""
    work = new_work_dir(spark, "salary_commuter_job")
    result = _jobs.commuter_job(_landed(spark, data_dir), SALARY)
    return _jobs.publish_keyed_text(result, "label", ["commuters", "total", "share"], work)


# --- streams ----------------------------------------------------------------

def _landed_stream(spark, data_dir):
    return _landing.landed_table_stream(spark, table_path(data_dir, "landed_lines"))


def _run_stream(spark, name, start, data_dir, **options) -> str:
    """Run a stream over all landed lines; returns its folder."""
    work = new_work_dir(spark, name)
    _landing.run_to_completion(start(_landed_stream(spark, data_dir), work, available_now=True, **options))
    return work


def stream_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The input audit kept current by a stream over the landed lines."""
    work = _run_stream(spark, "stream_input_audit", _running.start_input_audit, data_dir)
    return _running.audit_result(spark, work)


def stream_audit_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-file audit kept current by a stream over the landed lines."""
    work = _run_stream(spark, "stream_audit_by_file", _running.start_input_audit, data_dir, by_file=True)
    return _running.audit_result(spark, work, by_file=True)


def stream_age_share_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running global age shares over the landed lines."""
    work = _run_stream(spark, "stream_age_share_global", _running.start_global_shares, data_dir, dim=AGE)
    return _running.read_result(spark, work)


def stream_age_share_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched age shares over the landed lines, with per-block state."""
    work = _run_stream(spark, "stream_age_share_matched", _running.start_matched_shares, data_dir, dim=AGE)
    return _running.matched_result(spark, work, dim=AGE)


def stream_salary_share_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running global earnings shares over the landed lines."""
    work = _run_stream(spark, "stream_salary_share_global", _running.start_global_shares, data_dir, dim=SALARY)
    return _running.read_result(spark, work)


def stream_salary_share_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched earnings shares over the landed lines, with per-block state."""
    work = _run_stream(spark, "stream_salary_share_matched", _running.start_matched_shares, data_dir, dim=SALARY)
    return _running.matched_result(spark, work, dim=SALARY)


def stream_county_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running gender totals for every county over the landed lines."""
    work = _run_stream(spark, "stream_county_gender", _running.start_county_gender, data_dir)
    return _running.read_result(spark, work)


def stream_load_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flow rows appended exactly once as lines land."""
    work = new_work_dir(spark, "stream_load_typed")
    query = _running.start_typed_load(_landed_stream(spark, data_dir), work, available_now=True)
    _landing.run_to_completion(query)
    return _lines.read_typed_table(spark, work + "/tables", "flows")


def stream_new_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line once, as it landed first, though files are re-sent."""
    work = _run_stream(spark, "stream_new_lines", _passed_once.start_new_lines, data_dir)
    return _passed_once.new_lines(spark, work)
