"""Every job by name, in the form that returns all of its outputs.

Jobs with side outputs (quarantines, held-out predictions, centres, saved-model locations) map to
their ``*_job`` function; the others map to their plain function, whose DataFrame is the whole
result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabula.plans import audience, bodies, flowers, houses, lineitem, promotion, rain, ratings, recommend, reviews, vectors
from tabula.plans.job import JobResult
from tabula.streaming import rating_streams, recommendations, review_streams

Job = Callable[[SparkSession, str], "JobResult | DataFrame"]

JOBS: dict[str, Job] = {
    "flower_prep": flowers.flower_prep_job,
    "flower_train_test_split": flowers.flower_train_test_split,
    "flower_random_preview": flowers.flower_random_preview,
    "flower_column_summary": flowers.flower_column_summary,
    "flower_summary_by_species": flowers.flower_summary_by_species,
    "flower_quality_report": flowers.flower_quality_report,
    "flower_pearson_matrix": flowers.flower_pearson_matrix,
    "flower_spearman_matrix": flowers.flower_spearman_matrix,
    "flower_naive_bayes": flowers.flower_naive_bayes_job,
    "flower_decision_tree": flowers.flower_decision_tree_job,
    "flower_linear_svc": flowers.flower_linear_svc_job,
    "flower_tree_class_metrics": flowers.flower_tree_class_metrics,
    "flower_pca_tree": flowers.flower_pca_tree_job,
    "flower_logistic_regression": flowers.flower_logistic_regression,
    "flower_tree_cross_validation": flowers.flower_tree_cross_validation,
    "flower_model_batch_score": flowers.flower_model_batch_score_job,
    "flower_kmeans": flowers.flower_kmeans_job,
    "flower_kmeans_cost_by_k": flowers.flower_kmeans_cost_by_k,
    "flower_lda": flowers.flower_lda_job,
    "flower_csv_naive_bayes": flowers.flower_csv_naive_bayes_job,
    "flower_csv_decision_tree": flowers.flower_csv_decision_tree_job,
    "flower_pipeline_persist": flowers.flower_pipeline_persist_job,
    "house_prep": houses.house_prep_job,
    "house_price_outliers": houses.house_price_outliers,
    "house_price_by_district": houses.house_price_by_district,
    "house_price_quantiles_approx": houses.house_price_quantiles_approx,
    "house_square_price_correlation": houses.house_square_price_correlation,
    "district_square_price_correlation": houses.district_square_price_correlation,
    "house_linear_regression": houses.house_linear_regression_job,
    "house_isotonic_regression": houses.house_isotonic_regression,
    "house_logistic_regression": houses.house_logistic_regression,
    "body_prep": bodies.body_prep_job,
    "body_summary_by_sex": bodies.body_summary_by_sex,
    "body_decision_tree": bodies.body_decision_tree_job,
    "rain_basic_statistics": rain.rain_basic_statistics,
    "rain_station_summary": rain.rain_station_summary,
    "rain_year_pairs": rain.rain_year_pairs_job,
    "rain_year_correlation": rain.rain_year_correlation,
    "station_rain_correlation": rain.station_rain_correlation,
    "rain_year_index": rain.rain_year_index_job,
    "rating_ingest": ratings.rating_ingest_job,
    "rating_sources_merge": ratings.rating_sources_merge_job,
    "rating_lines_quality_report": ratings.rating_lines_quality_report,
    "rating_daily_activity": ratings.rating_daily_activity,
    "rating_late_arrivals": ratings.rating_late_arrivals,
    "item_rating_summary": ratings.item_rating_summary,
    "user_rating_summary": ratings.user_rating_summary,
    "item_distinct_users_approx": ratings.item_distinct_users_approx,
    "rating_value_histogram": ratings.rating_value_histogram,
    "rating_current_upsert": ratings.rating_current_upsert_job,
    "rating_history": ratings.rating_history_job,
    "als_fit_factors": recommend.als_fit_factors,
    "als_predict_cold_start": recommend.als_predict_cold_start,
    "als_recommend_top_k": recommend.als_recommend_top_k,
    "als_hyperparameter_search": recommend.als_hyperparameter_search,
    "similar_items": recommend.similar_items_job,
    "recommender_model_persist": recommend.recommender_model_persist_job,
    "movie_recommend": recommend.movie_recommend_job,
    "recommend_chosen_users": recommend.recommend_chosen_users_job,
    "recommender_full_run": recommend.recommender_full_run_job,
    "recommender_time_backtest": recommend.recommender_time_backtest_job,
    "recommender_ranking_quality": audience.recommender_ranking_quality_job,
    "recommender_model_promotion": promotion.recommender_model_promotion_job,
    "user_taste_groups": audience.user_taste_groups_job,
    "titles_liked_together": recommend.titles_liked_together,
    "review_prep": reviews.review_prep_job,
    "review_term_counts": reviews.review_term_counts,
    "review_tfidf": reviews.review_tfidf,
    "review_doc_freq": reviews.review_doc_freq,
    "review_word_chi_square": reviews.review_word_chi_square,
    "review_discriminative_words": reviews.review_discriminative_words,
    "review_length_quantiles_approx": reviews.review_length_quantiles_approx,
    "review_sentiment": reviews.review_sentiment_job,
    "review_sentiment_svc": reviews.review_sentiment_svc_job,
    "review_sentiment_cross_validation": reviews.review_sentiment_cross_validation,
    "review_topics": reviews.review_topics_job,
    "review_topic_mix": reviews.review_topic_mix,
    "review_topic_top_terms": reviews.review_topic_top_terms,
    "review_topic_fit_quality": reviews.review_topic_fit_quality,
    "vector_column_build": vectors.vector_column_build_job,
    "vector_add": vectors.vector_add,
    "vector_gram_matrix": vectors.vector_gram_matrix,
    "vector_matrix_entries": vectors.vector_matrix_entries,
    "vector_matrix_transpose": vectors.vector_matrix_transpose,
    "vector_correlation_matrices": vectors.vector_correlation_matrices,
    "vector_column_summary": vectors.vector_column_summary,
    "vector_pca_projection": vectors.vector_pca_projection,
    "lineitem_chi_square": lineitem.lineitem_chi_square,
    "rating_lines_stream_parse": rating_streams.rating_lines_stream_parse,
    "rating_stream_ingest": rating_streams.rating_stream_ingest,
    "rating_stream_current_upsert": rating_streams.rating_stream_current_upsert,
    "rating_stream_item_hourly": rating_streams.rating_stream_item_hourly,
    "rating_stream_user_stats": rating_streams.rating_stream_user_stats,
    "rating_stream_daily_top_items": rating_streams.rating_stream_daily_top_items,
    "rating_stream_hourly_users_approx": rating_streams.rating_stream_hourly_users_approx,
    "rating_stream_late_report": rating_streams.rating_stream_late_report,
    "rating_stream_model_refresh": rating_streams.rating_stream_model_refresh,
    "recommend_from_stream": recommendations.recommend_from_stream_job,
    "review_stream_scoring": review_streams.review_stream_scoring,
}


def run(spark: SparkSession, name: str, data_dir: str, **folders: str | int) -> JobResult:
    """Run job ``name`` over the tables in ``data_dir`` and return all of its outputs.

    ``folders`` are what a job keeps between runs (``work_dir`` of a stream, ``table_dir`` and
    ``batch_id`` of a stored table, ``model_dir``); a job that has no such parameter refuses it."""
    if name not in JOBS:
        raise KeyError(f"unknown job {name!r}; known jobs: {', '.join(sorted(JOBS))}")
    out = JOBS[name](spark, data_dir, **folders)
    return out if isinstance(out, JobResult) else JobResult(out)
