"""Runnable catalogue jobs: each takes a session and the folder holding the raw tables.

``run_catalogue`` is the whole job (read, clean, select, enrich, marts, write, publish,
summarise). The other functions expose one of its outputs each, computed the same way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import session
from cadenza.plans import catalogue as cat
from cadenza.sources import database, files
from cadenza.sources.raw import RawTables


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    session.prepare(spark)
    t = RawTables(spark, folder)
    return t.catalog_tracks, t.chart_songs, t.watch_terms


def prepared_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    tracks, _, terms = _inputs(spark, folder)
    return cat.prepare_catalogue(tracks, terms)


def prepared_chart(spark: SparkSession, folder: str) -> DataFrame:
    _, chart, terms = _inputs(spark, folder)
    return cat.prepare_chart(chart, terms)


def enriched_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    tracks, chart, terms = _inputs(spark, folder)
    return cat.chart_enrichment(cat.prepare_catalogue(tracks, terms), cat.prepare_chart(chart, terms))


def unmatched_chart_rows(spark: SparkSession, folder: str) -> DataFrame:
    tracks, chart, terms = _inputs(spark, folder)
    return cat.chart_unmatched(cat.prepare_catalogue(tracks, terms), cat.prepare_chart(chart, terms))


def chart_match_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Which catalogue track may each unmatched chart song be?"""
    tracks, chart, terms = _inputs(spark, folder)
    return cat.match_suggestions(cat.prepare_catalogue(tracks, terms), cat.prepare_chart(chart, terms))


def chart_tolerant_match(spark: SparkSession, folder: str) -> DataFrame:
    """Which tracks may a chart song be, if both its title and its artist are misspelt?"""
    tracks, chart, _ = _inputs(spark, folder)
    return cat.tolerant_matches(tracks, chart)


def artist_collaborations(spark: SparkSession, folder: str) -> DataFrame:
    """Who makes music together?"""
    return cat.artist_collaborations(_inputs(spark, folder)[0])


def top_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return cat.top_tracks(enriched_catalogue(spark, folder))


def artist_profile(spark: SparkSession, folder: str) -> DataFrame:
    return cat.artist_profile(enriched_catalogue(spark, folder))


def genre_profile(spark: SparkSession, folder: str) -> DataFrame:
    return cat.genre_profile(enriched_catalogue(spark, folder))


def explicit_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return cat.explicit_analysis(enriched_catalogue(spark, folder))


def match_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return cat.match_coverage(enriched_catalogue(spark, folder))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    enriched = enriched_catalogue(spark, folder)
    return cat.catalogue_summary(enriched, cat.artist_profile(enriched))


# ----------------------------------------------------------------------------------------------
# the whole job


@dataclass
class CatalogueRun:
    """Outputs of one catalogue run."""

    merged: DataFrame
    marts: dict[str, DataFrame]
    summary: DataFrame
    stage_counts: DataFrame
    written_marts: list[str] = field(default_factory=list)
    published: list[str] = field(default_factory=list)


def stage_counts(raw_tracks: DataFrame, raw_chart: DataFrame, terms: DataFrame) -> DataFrame:
    """Row counts after each stage of the catalogue job, as (stage, row_count) rows.

    Each stage's count is one aggregate over that stage's plan; the union runs them as one job.
    """
    dedup = cat.deduplicate_tracks(raw_tracks)
    complete = cat.complete_tracks(dedup)
    selected = cat.prepare_catalogue(raw_tracks, terms)
    chart_complete = cat.complete_chart(raw_chart)
    chart_selected = cat.prepare_chart(raw_chart, terms)
    merged = cat.chart_enrichment(selected, chart_selected)
    stages = [
        ("catalogue_read", raw_tracks),
        ("catalogue_deduplicated", dedup),
        ("catalogue_complete", complete),
        ("catalogue_selected", selected),
        ("chart_read", raw_chart),
        ("chart_complete", chart_complete),
        ("chart_selected", chart_selected),
        ("merged", merged),
    ]
    return count_stages(stages)


def count_stages(stages: list[tuple[str, DataFrame]]) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("stage"), F.col("row_count")
        )
        for name, df in stages
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_counts(tracks: DataFrame, chart: DataFrame, terms: DataFrame, merged: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """(stage, dataset, row_count) of one run, from what it read to every table it wrote."""
    first = cat.deduplicate_tracks(tracks)
    stages = {
        "read/catalogue": tracks, "read/chart": chart, "deduplicated/catalogue": first,
        "complete/catalogue": cat.complete_tracks(first), "complete/chart": cat.complete_chart(chart),
        "selected/catalogue": cat.prepare_catalogue(tracks, terms), "selected/chart": cat.prepare_chart(chart, terms),
        "merged/tracks": merged, "written/dim_tracks": merged, **{f"written/{name}": mart for name, mart in marts.items()},
    }
    at = F.split("stage", "/")
    return count_stages(list(stages.items())).select(at[0].alias("stage"), at[1].alias("dataset"), "row_count")


def run_catalogue(
    spark: SparkSession,
    tracks_export: DataFrame,
    chart_export: DataFrame,
    watch_terms: DataFrame,
    out_root: str,
    jdbc_url: str | None = None,
    jdbc_properties: dict[str, str] | None = None,
) -> CatalogueRun:
    """Clean and select tracks, attach chart streams, build and write the marts, publish and
    summarise. Writes ``<out_root>/stage``, ``<out_root>/mart_<name>`` and the run's row counts in
    ``<out_root>/stage_counts``. The chart may have headers of its own, and no artist column. Replaces the tables in the reporting database when a JDBC URL is
    given."""
    session.prepare(spark)
    chart_export = cat.with_chart_names(chart_export)
    catalogue = cat.prepare_catalogue(tracks_export, watch_terms)
    chart = cat.prepare_chart(chart_export, watch_terms)
    merged = cat.chart_enrichment(catalogue, chart)
    stage_path = f"{out_root}/stage"
    files.write_csv(merged, stage_path)
    # Later steps read the written stage table, so the cleaning plan runs once.
    merged = files.read_csv(spark, stage_path, merged.schema)
    marts = cat.catalogue_marts(merged)
    written = files.write_marts_csv(marts, out_root)
    published: list[str] = []
    counts = run_counts(tracks_export, chart_export, watch_terms, merged, {name: marts[name] for name in written})
    files.write_table(counts, f"{out_root}/stage_counts")
    if jdbc_url is not None:
        published = database.publish_tables(spark, merged, marts, jdbc_url, jdbc_properties or {})
    summary = cat.catalogue_summary(merged, marts["artist_profile"])
    return CatalogueRun(merged, marts, summary, spark.read.parquet(f"{out_root}/stage_counts"), written, published)


def run_catalogue_from_exports(
    spark: SparkSession,
    tracks_csv: str,
    chart_csv: str,
    watch_terms: DataFrame,
    out_root: str,
    jdbc_url: str | None = None,
    jdbc_properties: dict[str, str] | None = None,
) -> CatalogueRun:
    """The catalogue job over landed CSV exports: the catalogue as UTF-8, the chart as Latin-1,
    both read with an all-text schema taken from their header rows."""
    def text_schema(path: str, encoding: str):
        header = spark.read.option("encoding", encoding).option("header", "true").csv(path).columns
        return files.all_text_schema(header)

    tracks = files.in_file_order(files.read_catalogue_csv(spark, tracks_csv, text_schema(tracks_csv, "UTF-8")))
    chart = files.read_chart_csv(spark, chart_csv, text_schema(chart_csv, "ISO-8859-1"))
    return run_catalogue(spark, tracks, chart, watch_terms, out_root, jdbc_url, jdbc_properties)


def _run(spark: SparkSession, folder: str) -> CatalogueRun:
    tracks, chart, terms = _inputs(spark, folder)
    url, properties = database.reporting_database(spark) or (None, None)
    return run_catalogue(spark, tracks, chart, terms, f"{session.storage_root(spark)}/catalogue", url, properties)


def catalogue_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole catalogue job over the raw tables in ``folder``; returns the merged table.

    Publishes too where the session names a reporting database (``spark.cadenza.jdbc.url``).
    """
    return _run(spark, folder).merged


def catalogue_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The row counts that a run of the catalogue job recorded after each of its stages."""
    return _run(spark, folder).stage_counts


def stage_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the merged table and marts as CSV, replacing the last export; return the merged
    table read back."""
    merged = enriched_catalogue(spark, folder)
    root = f"{session.storage_root(spark)}/catalogue_csv"
    files.write_csv(merged, f"{root}/stage")
    files.write_marts_csv(cat.catalogue_marts(merged), root)
    return files.read_csv(spark, f"{root}/stage", merged.schema)


def publish_catalogue_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the merged table and marts to the reporting database; return dim_tracks read back."""
    url, props = database.required_database(spark)
    merged = enriched_catalogue(spark, folder)
    database.publish_tables(spark, merged, cat.catalogue_marts(merged), url, props)
    back = database.read_back(spark, url, "dim_tracks", props)
    return back.select(*[F.col(f.name).cast(f.dataType) for f in merged.schema.fields])


def publish_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Load the merged table as all-text dim_tracks in one transaction; return it read back."""
    url, props = database.required_database(spark)
    merged = enriched_catalogue(spark, folder)
    database.publish_as_text(spark, merged, url, "dim_tracks", props)
    back = database.read_back(spark, url, "dim_tracks", props)
    return back.select(*[F.col(c).alias(c) for c in merged.columns])
