"""Command-line entry for running jobs with spark-submit or ``python -m``.

    python -m threadhouse.cli list
    python -m threadhouse.cli run JOB DATA_DIR OUTPUT
    python -m threadhouse.cli load-month DATA_DIR WAREHOUSE MONTH
    python -m threadhouse.cli load-archives LANDING WAREHOUSE
    python -m threadhouse.cli rebuild DATA_DIR WAREHOUSE [FIRST LAST]

``run`` writes the job's result as Parquet to OUTPUT (replacing it);
``load-month`` appends one monthly pair of dumps to a warehouse and merges its
dimensions; ``load-archives`` loads the archive files that a warehouse has not
seen; ``rebuild`` recreates a warehouse from every monthly dump.
"""

from __future__ import annotations

import argparse
import json
import sys

from .plans import (
    activity, approx, archives, audience, dumps, ingest, models, quality, reports, star, threads, warehouse,
)
from .sources.archives import archive_files

JOBS = {
    "submission_fact": star.submission_fact_job,
    "comment_fact": star.comment_fact_job,
    "author_dimension": star.author_dimension_job,
    "community_dimension": star.community_dimension_job,
    "attach_author_id": star.attach_author_id_job,
    "drop_deleted_authors": star.drop_deleted_authors_job,
    "limit_text_length": star.limit_text_length_job,
    "submission_hours": star.submission_hours_job,
    "comment_fact_latest": star.comment_fact_latest_job,
    "epoch_to_text": star.epoch_to_text_job,
    "distinct_snapshot_communities": star.distinct_snapshot_communities_job,
    "delete_matching_communities": star.delete_matching_communities_job,
    "upsert_communities": star.upsert_communities_job,
    "upsert_authors": star.upsert_authors_job,
    "reports_from_dump_lines": dumps.reports_from_dump_lines_job,
    "score_density": reports.score_density_job,
    "score_density_exact": reports.score_density_exact_job,
    "score_density_latest": reports.score_density_latest_job,
    "best_posting_hour": reports.best_posting_hour_job,
    "active_subreddit": reports.active_subreddit_job,
    "write_clustered_by_community": reports.write_clustered_by_community_job,
    "monthly_leaderboard": reports.monthly_leaderboard_job,
    "rank_communities": reports.rank_communities_job,
    "top_communities_per_month": reports.top_communities_per_month_job,
    "active_authors_trend": activity.active_authors_trend_job,
    "trending_communities": activity.trending_communities_job,
    "community_monthly_stats": activity.community_monthly_stats_job,
    "hourly_comment_activity": activity.hourly_comment_activity_job,
    "weekday_hour_density": activity.weekday_hour_density_job,
    "monthly_score_density": activity.monthly_score_density_job,
    "deleted_content_share": activity.deleted_content_share_job,
    "text_length_audit": activity.text_length_audit_job,
    "community_name_history": activity.community_name_history_job,
    "author_activity_summary": activity.author_activity_summary_job,
    "author_community_affinity": activity.author_community_affinity_job,
    "new_authors_per_month": activity.new_authors_per_month_job,
    "author_retention_cohorts": activity.author_retention_cohorts_job,
    "top_commenters_per_month": activity.top_commenters_per_month_job,
    "posters_who_comment": activity.posters_who_comment_job,
    "dump_profile": quality.dump_profile_job,
    "duplicate_records": quality.duplicate_records_job,
    "latest_post_versions": quality.latest_post_versions_job,
    "late_arrival_matrix": quality.late_arrival_matrix_job,
    "retrieval_lag_by_dump": quality.retrieval_lag_by_dump_job,
    "validate_records": quality.validate_records_job,
    "orphan_comments": quality.orphan_comments_job,
    "comment_count_audit": quality.comment_count_audit_job,
    "top_threads_per_community": quality.top_threads_per_community_job,
    "community_snapshot_audit": quality.community_snapshot_audit_job,
    "parse_submission_lines": ingest.parse_submission_lines_job,
    "parse_comment_lines": ingest.parse_comment_lines_job,
    "quarantine_bad_lines": ingest.quarantine_bad_lines_job,
    "land_archives": ingest.land_archives_job,
    "facts_by_event_month": warehouse.facts_by_event_month_job,
    "reports_from_dumps": dumps.reports_from_dumps_job,
    "archives_to_warehouse": archives.archives_to_warehouse_job,
    "active_authors_revisions": activity.active_authors_revisions_job,
    "activity_spikes": activity.activity_spikes_job,
    "audience_moves": audience.audience_moves_job,
    "audience_over_months": audience.audience_over_months_job,
    "community_overlap_sketch": audience.community_overlap_sketch_job,
    "active_authors_forecast": audience.active_authors_forecast_job,
    "community_keywords": audience.community_keywords_job,
    "reply_pairs": threads.reply_pairs_job,
    "thread_depth": threads.thread_depth_job,
    "thread_summary": threads.thread_summary_job,
    "author_reply_components": threads.author_reply_components_job,
    "author_influence_rank": threads.author_influence_rank_job,
    "approx_monthly_active_authors": approx.approx_monthly_active_authors_job,
    "approx_score_quantiles": approx.approx_score_quantiles_job,
    "approx_heavy_commenters": approx.approx_heavy_commenters_job,
    "post_score_model": models.post_score_model_job,
    "community_topic_clusters": models.community_topic_clusters_job,
    "community_recommendations": models.community_recommendations_job,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="threadhouse", description="Forum-archive warehouse jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and save its result as Parquet")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("output")
    load = sub.add_parser("load-month", help="load one monthly pair of dumps into a warehouse")
    load.add_argument("data_dir")
    load.add_argument("warehouse")
    load.add_argument("month", help="YYYY-MM")
    land = sub.add_parser("load-archives", help="load archive files that a warehouse has not seen")
    land.add_argument("landing", help="folder of archive files")
    land.add_argument("warehouse")
    rebuild = sub.add_parser("rebuild", help="rebuild a warehouse from every monthly dump")
    rebuild.add_argument("data_dir")
    rebuild.add_argument("warehouse")
    rebuild.add_argument("first", nargs="?", default=warehouse.FIRST_MONTH)
    rebuild.add_argument("last", nargs="?", default=warehouse.LAST_MONTH)
    return parser


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    from pyspark.sql import SparkSession

    from .session import apply_cluster_settings

    spark = SparkSession.builder.appName(f"threadhouse-{args.command}").getOrCreate()
    apply_cluster_settings(spark)
    if args.command == "run":
        JOBS[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output)
    elif args.command == "load-month":
        print(json.dumps(warehouse.load_month(spark, args.data_dir, args.warehouse, args.month)))
    elif args.command == "load-archives":
        archives.load_archives(spark, archive_files(spark, args.landing), args.warehouse).show(1000, truncate=False)
    elif args.command == "rebuild":
        print(json.dumps(warehouse.rebuild(spark, args.data_dir, args.warehouse, args.first, args.last)))
    return 0


if __name__ == "__main__":
    sys.exit(main())
