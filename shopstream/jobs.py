"""Command line runner: compute one query over a tables folder and write it out.

    python -m shopstream.jobs high_value_customers --tables /data/shop --out /data/reports/hvc
    python -m shopstream.jobs high_value_customers --tables /data/shop --explain

Streaming jobs run with explicit output and checkpoint folders, so running the
same command again resumes from the checkpoint and processes only new input:

    python -m shopstream.jobs click_routing_stream --stream --tables /data/shop \
        --out /data/routes --checkpoint /data/checkpoints/routes

Options ``--master`` and ``--conf key=value`` are passed to the session;
``spark.checkpoint.dir`` must name a shared folder for the streaming queries
and the components query.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.plans import articles, audits, carts, click_analytics, clicks, erasure, models, orders, recommendations, streams, users
from shopstream.session import build_session
from shopstream.streaming import alerts as stream_alerts
from shopstream.streaming import carts as stream_carts
from shopstream.streaming import clicks as stream_clicks
from shopstream.streaming import holds as stream_holds
from shopstream.streaming import price_alerts as stream_price_alerts
from shopstream.streaming import tables as stream_tables

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "read_click_records": clicks.read_click_records,
    "parse_clicks": clicks.parse_clicks,
    "dead_letter_clicks": clicks.dead_letter_clicks,
    "click_routing": clicks.click_routing,
    "click_ingest_metrics": clicks.click_ingest_metrics,
    "click_json_export": clicks.click_json_export,
    "keyed_record_publish": clicks.keyed_record_publish,
    "click_transcode": clicks.click_transcode,
    "click_avro_roundtrip": clicks.click_avro_roundtrip,
    "user_click_sessions": click_analytics.user_click_sessions,
    "click_fraud": click_analytics.click_fraud,
    "burst_messages": click_analytics.burst_messages,
    "shared_ip_user_groups": click_analytics.shared_ip_user_groups,
    "hourly_click_counts": click_analytics.hourly_click_counts,
    "top_products_daily": click_analytics.top_products_daily,
    "referrer_host_counts": click_analytics.referrer_host_counts,
    "user_click_profile": click_analytics.user_click_profile,
    "approx_distinct_users_hourly": click_analytics.approx_distinct_users_hourly,
    "approx_bytes_quantiles": click_analytics.approx_bytes_quantiles,
    "approx_top_referrers": click_analytics.approx_top_referrers,
    "stratified_click_sample": click_analytics.stratified_click_sample,
    "click_to_order_conversion": click_analytics.click_to_order_conversion,
    "session_conversion_funnel": click_analytics.session_conversion_funnel,
    "clicks_with_user": click_analytics.clicks_with_user,
    "daily_active_users": click_analytics.daily_active_users,
    "returning_users": click_analytics.returning_users,
    "cart_abandonment_daily": carts.cart_abandonment_daily,
    "article_catalog": articles.article_catalog,
    "article_price_history": articles.article_price_history,
    "article_hash_ids": articles.article_hash_ids,
    "category_price_summary": articles.category_price_summary,
    "article_feed_merge": articles.article_feed_merge,
    "article_feed_quarantine": articles.article_feed_quarantine,
    "feed_id_mismatches": articles.feed_id_mismatches,
    "article_price_change_impact": articles.article_price_change_impact,
    "price_cart_events": carts.price_cart_events,
    "price_cart_events_asof": carts.price_cart_events_asof,
    "rejected_cart_events": carts.rejected_cart_events,
    "cart_totals": carts.cart_totals,
    "cart_total_changelog": carts.cart_total_changelog,
    "cart_net_contents": carts.cart_net_contents,
    "abandoned_carts": carts.abandoned_carts,
    "article_cart_activity": carts.article_cart_activity,
    "frequent_article_pairs": carts.frequent_article_pairs,
    "order_cart_asof": orders.order_cart_asof,
    "order_net_quantities": orders.order_net_quantities,
    "order_dearest_item": orders.order_dearest_item,
    "rejected_orders": orders.rejected_orders,
    "user_spend_sessions": orders.user_spend_sessions,
    "high_value_customers": orders.high_value_customers,
    "dedupe_orders": orders.dedupe_orders,
    "user_order_totals": orders.user_order_totals,
    "category_revenue": orders.category_revenue,
    "basket_value_quantiles": orders.basket_value_quantiles,
    "user_directory": users.user_directory,
    "user_lookup": users.user_lookup,
    "user_changelog_compaction": users.user_changelog_compaction,
    "user_history": users.user_history,
    "mail_domain_counts": users.mail_domain_counts,
    "shared_mail_users": users.shared_mail_users,
    "user_change_counts": users.user_change_counts,
    "user_activity_summary": users.user_activity_summary,
    "late_record_report": audits.late_record_report,
    "offset_gap_audit": audits.offset_gap_audit,
    "redelivery_audit": audits.redelivery_audit,
    "user_behavior_segments": models.user_behavior_segments,
    "fraud_click_scoring": models.fraud_click_scoring,
    "order_propensity": models.order_propensity,
    "click_stream_dedup": streams.click_stream_dedup,
    "click_routing_stream": streams.click_routing_stream,
    "click_sessions_no_grace_stream": streams.click_sessions_no_grace_stream,
    "click_fraud_stream": streams.click_fraud_stream,
    "user_directory_stream": streams.user_directory_stream,
    "article_feed_merge_stream": streams.article_feed_merge_stream,
    "cart_totals_stream": streams.cart_totals_stream,
    "cart_order_match_stream": streams.cart_order_match_stream,
    "high_value_customers_stream": streams.high_value_customers_stream,
    "order_fraud_hold_stream": streams.order_fraud_hold_stream,
    "price_drop_alerts_stream": streams.price_drop_alerts_stream,
    "sales_facts": orders.sales_facts,
    "user_data_erasure": erasure.user_data_erasure,
    "article_recommendations": recommendations.article_recommendations,
}


# Streaming jobs: (spark, tables, out, checkpoint) -> None; rerun to resume.
STREAM_JOBS = {
    "click_stream_dedup": stream_clicks.run_click_dedup,
    "click_routing_stream": stream_clicks.run_click_routing,
    "click_sessions_no_grace_stream": stream_clicks.run_sessions_no_grace,
    "click_fraud_stream": stream_alerts.run_fraud_alerts,
    "user_directory_stream": stream_tables.run_user_directory,
    "article_feed_merge_stream": stream_tables.run_article_feed_merge,
    "cart_totals_stream": stream_carts.run_cart_totals,
    "cart_order_match_stream": stream_carts.run_order_matching,
    "high_value_customers_stream": stream_carts.run_high_value_customers,
    "order_fraud_hold_stream": stream_holds.run_order_holds,
    "price_drop_alerts_stream": stream_price_alerts.run_price_drop_alerts,
}

# Key columns of each query's output: outputs are written clustered by them.
KEYS: dict[str, list[str]] = {
    "user_click_sessions": ["userId"], "click_fraud": ["userID"], "burst_messages": ["userId"],
    "shared_ip_user_groups": ["userId"], "user_click_profile": ["userId"], "clicks_with_user": ["userId"],
    "article_catalog": ["articleID"], "article_hash_ids": ["articleID"], "article_feed_merge": ["articleId"],
    "cart_totals": ["cartID"], "cart_total_changelog": ["cartID"], "cart_net_contents": ["cartID"],
    "abandoned_carts": ["cartID"], "article_cart_activity": ["articleID"], "order_cart_asof": ["cartID"],
    "user_spend_sessions": ["userID"], "high_value_customers": ["userID"], "dedupe_orders": ["orderID"],
    "user_order_totals": ["userID"], "user_directory": ["ID"], "user_lookup": ["id"],
    "user_changelog_compaction": ["record_key"], "user_history": ["ID"], "user_change_counts": ["record_key"],
    "user_activity_summary": ["ID"], "user_behavior_segments": ["userId"], "order_propensity": ["userId"],
    "cart_totals_stream": ["cartID"], "user_directory_stream": ["ID"], "article_feed_merge_stream": ["articleId"],
    "high_value_customers_stream": ["userID"], "article_recommendations": ["userID"],
}


def write_keyed(df: DataFrame, path: str, keys: list[str] | None, files: int | None = None) -> None:
    """Write ``df`` as Parquet at ``path`` (which must not exist); with ``keys``, clustered by them.

    Rows of a key lie together, sorted, so a reader filtering on the key skips
    most row groups; a key too frequent for one file is spread over several.
    """
    if keys:
        # Without a fixed count AQE sizes the output files from the data.
        df = (df.repartition(files, *keys) if files else df.hint("rebalance", *map(F.col, keys))).sortWithinPartitions(*keys)
    df.write.parquet(path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", choices=sorted(QUERIES))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="output folder (Parquet); must not exist yet")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan of the result; queries that write intermediates "
                             "or stream run these parts first")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="key=value session setting")
    parser.add_argument("--stream", action="store_true", help="run a streaming job until its input is consumed")
    parser.add_argument("--every", help="keep a streaming job running and take in new records at this interval, such as '1 minute'")
    parser.add_argument("--checkpoint", help="checkpoint folder of a streaming job")
    parser.add_argument("--large-scale", action="store_true",
                        help="apply the settings for very large tables (see session.LARGE_SCALE_CONF)")
    args = parser.parse_args(argv)
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, f"shopstream-{args.query}", conf, large_scale=args.large_scale)
    if args.explain:
        QUERIES[args.query](spark, args.tables).explain("formatted")
        return
    if not args.out:
        parser.error("--out is required unless --explain is given")
    if args.stream:
        if args.query not in STREAM_JOBS or not args.checkpoint:
            parser.error("--stream needs a streaming query and --checkpoint")
        STREAM_JOBS[args.query](spark, args.tables, args.out, args.checkpoint, every=args.every)
        if args.every:
            spark.streams.awaitAnyTermination()
        return
    if args.query == "sales_facts":
        orders.write_sales_facts(spark, args.tables, args.out)
        return
    if args.query == "user_data_erasure":
        erasure.write_erased_topics(spark, args.tables, args.out)
        return
    if args.query == "click_routing":
        counts = clicks.write_click_routes(spark, args.tables, args.out)
        print(" ".join(f"{route}={n}" for route, n in counts.items()))
        return
    write_keyed(QUERIES[args.query](spark, args.tables), args.out, KEYS.get(args.query))


if __name__ == "__main__":
    main()
