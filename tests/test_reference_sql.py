"""Every job with a stated result matches its DuckDB reference SQL on the sample and the odd tables."""

import pytest

from helpers import ODD, SF, duck_bag, spark_bag
from tidepool.jobs import feed, feed_sql, orders, orders_sql, streams

CASES = [
    (feed.reject_bad_records, feed_sql.REJECT_BAD_RECORDS_SQL),
    (feed.parse_tweets, feed_sql.PARSE_TWEETS_SQL),
    (feed.feed_validation_summary, feed_sql.FEED_VALIDATION_SUMMARY_SQL),
    (feed.tweet_text, feed_sql.TWEET_TEXT_SQL),
    (feed.text_preview, feed_sql.TEXT_PREVIEW_SQL),
    (feed.track_filter, feed_sql.TRACK_FILTER_SQL),
    (feed.trending_words, feed_sql.TRENDING_WORDS_SQL),
    (feed.trending_hashtags, feed_sql.TRENDING_HASHTAGS_SQL),
    (feed.top_words_by_lang, feed_sql.TOP_WORDS_BY_LANG_SQL),
    (feed.explode_hashtags, feed_sql.EXPLODE_HASHTAGS_SQL),
    (feed.tokenize, feed_sql.TOKENIZE_SQL),
    (feed.remove_stop_words, feed_sql.REMOVE_STOP_WORDS_SQL),
    (feed.document_word_counts, feed_sql.DOCUMENT_WORD_COUNTS_SQL),
    (feed.word_counts, feed_sql.WORD_COUNTS_SQL),
    (feed.top_words, feed_sql.TOP_WORDS_SQL),
    (feed.top_vocabulary, feed_sql.TOP_VOCABULARY_SQL),
    (feed.distinct_words, feed_sql.DISTINCT_WORDS_SQL),
    (feed.format_leaderboard, feed_sql.FORMAT_LEADERBOARD_SQL),
    (feed.hashtag_counts, feed_sql.HASHTAG_COUNTS_SQL),
    (feed.keyword_mentions, feed_sql.KEYWORD_MENTIONS_SQL),
    (streams.running_top_words, feed_sql.TRENDING_WORDS_SQL),
    (streams.running_top_hashtags, feed_sql.TRENDING_HASHTAGS_SQL),
    (streams.resume_word_counts, feed_sql.KEPT_WORD_COUNTS_SQL),
    (streams.read_tweet_stream, feed_sql.READ_TWEET_LINES_SQL),
    (orders.order_processing, orders_sql.ORDER_PROCESSING_SQL),
    (streams.order_stream_processing, orders_sql.ORDER_PROCESSING_SQL),
    (orders.order_fill_count, orders_sql.ORDER_FILL_COUNT_SQL),
    (streams.order_fill_count_stream, orders_sql.ORDER_FILL_COUNT_SQL),
    (orders.order_traded_quantity, orders_sql.ORDER_TRADED_QUANTITY_SQL),
    (orders.take_orders, orders_sql.TAKE_ORDERS_SQL),
    (streams.read_order_stream, orders_sql.READ_ORDER_REQUESTS_SQL),
    (orders.order_stage_metrics, orders_sql.ORDER_STAGE_METRICS_SQL),
    (orders.validate_orders, orders_sql.VALIDATE_ORDERS_SQL),
    (orders.order_type_name, orders_sql.ORDER_TYPE_NAME_SQL),
    (orders.to_price, orders_sql.TO_PRICE_SQL),
    (orders.assign_order_ids, orders_sql.ASSIGN_ORDER_IDS_SQL),
    (orders.to_order_log, orders_sql.TO_ORDER_LOG_SQL),
    (orders.to_execution_requests, orders_sql.TO_EXECUTION_REQUESTS_SQL),
    (orders.assign_execution_ids, orders_sql.ASSIGN_EXECUTION_IDS_SQL),
    (orders.write_order_log, orders_sql.WRITE_ORDER_LOG_SQL),
    (orders.fan_out, orders_sql.FAN_OUT_SQL),
    (orders.upsert_order_log, orders_sql.UPSERT_ORDER_LOG_SQL),
    (orders.even_sum, orders_sql.EVEN_SUM_SQL),
    (orders.filter_even, orders_sql.FILTER_EVEN_SQL),
    (orders.sum_values, orders_sql.SUM_VALUES_SQL),
    (streams.merge_streams, orders_sql.MERGE_STREAMS_SQL),
    (orders.incomplete_orders, orders_sql.INCOMPLETE_ORDERS_SQL),
    (orders.orphan_executions, orders_sql.ORPHAN_EXECUTIONS_SQL),
    (orders.order_id_gaps, orders_sql.ORDER_ID_GAPS_SQL),
    (orders.order_fill_status, orders_sql.ORDER_FILL_STATUS_SQL),
    (orders.traded_quantity_by_symbol, orders_sql.TRADED_QUANTITY_BY_SYMBOL_SQL),
    (orders.order_totals_by_user, orders_sql.ORDER_TOTALS_BY_USER_SQL),
    (orders.traded_quantity, orders_sql.TRADED_QUANTITY_SQL),
    (orders.total_fill_count, orders_sql.TOTAL_FILL_COUNT_SQL),
    (orders.fills_per_order, orders_sql.FILLS_PER_ORDER_SQL),
    (orders.replayed_executions, orders_sql.REPLAYED_EXECUTIONS_SQL),
    (orders.traded_quantity_deduplicated, orders_sql.TRADED_QUANTITY_DEDUPLICATED_SQL),
    (streams.running_traded_quantity, orders_sql.RUNNING_TRADED_QUANTITY_SQL),
    (feed.trending_words_by_hour, feed_sql.TRENDING_WORDS_BY_HOUR_SQL),
    (feed.rising_words, feed_sql.RISING_WORDS_SQL),
    (feed.trend_context, feed_sql.TREND_CONTEXT_SQL),
    (orders.symbol_price_bars, orders_sql.SYMBOL_PRICE_BARS_SQL),
    (orders.resubmitted_orders, orders_sql.RESUBMITTED_ORDERS_SQL),
    (feed.feed_outages, feed_sql.FEED_OUTAGES_SQL),
    (orders.order_market_price, orders_sql.ORDER_MARKET_PRICE_SQL),
    (streams.trade_tape, orders_sql.TRADE_TAPE_SQL),
    (feed.account_share, feed_sql.ACCOUNT_SHARE_SQL),
]


@pytest.mark.parametrize("root", [SF, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, duck, root, job, sql):
    got = spark_bag(job(spark, root))
    want = duck_bag(duck[root], sql)
    assert len(got) == len(want)
    assert got == want
