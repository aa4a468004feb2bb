"""Every job by name, for the command line."""

from __future__ import annotations

from feedlens.plans import archive, clustering, feed, streams, text

JOBS = {
    fn.__name__: fn
    for fn in (
        archive.archive_top_mentions, archive.top_mentions_by_language,
        archive.mention_occurrences, archive.approx_distinct_mentions,
        archive.approx_distinct_mentions_by_language, archive.approx_mention_heavy_hitters,
        archive.japanese_statuses, archive.language_census, archive.rarest_languages,
        archive.tracked_term_hits, archive.tracked_statuses_by_language,
        archive.flatten_statuses, archive.encode_status_json, archive.status_schema_report,
        archive.redelivery_report, archive.status_archive_dedup,
        text.clean_status_text, text.strip_urls_only, text.clean_long_texts,
        text.clustering_stage_counts, text.status_char_bigrams, text.char_ngram_profile,
        text.hashed_bigram_counts, text.hashed_bigram_counts_legacy,
        clustering.kmeans_assign_fixed_centres, clustering.kmeans_cost_fixed_centres,
        clustering.kmeans_lloyd_fixed_init, clustering.language_clustering,
        clustering.cluster_language_accuracy, clustering.kmeans_k_sweep,
        clustering.feed_cluster_scoring, clustering.language_prediction,
        feed.status_line_decode, feed.status_line_quarantine, feed.archive_batch_counts,
        feed.exploration_stage_counts, feed.feed_language_census, feed.sampled_schema_scan,
        feed.archive_exploration, feed.flat_tweet_decode, feed.flat_tweet_decode_strict,
        feed.mention_ranking,
        streams.stream_status_ingest, streams.stream_status_upsert,
        streams.tracked_feed_capture, streams.tracked_feed_capture_typed,
        streams.flat_feed_capture, streams.stream_archive_statuses,
        streams.stream_track_filter, streams.stream_language_counts,
        streams.stream_mention_counts, streams.stream_top_mentions,
        streams.stream_tracked_language_counts, streams.stream_cluster_scoring,
        streams.stream_language_prediction,
    )
}
