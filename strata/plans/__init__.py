"""The jobs: each is a function ``(spark, data_dir) -> DataFrame`` over the
tables of a data folder.

* :mod:`~strata.plans.graph_jobs`: link graph shape, PageRank, the raw link export.
* :mod:`~strata.plans.rating_jobs`: rating ingest, time slices, id dictionaries, data quality.
* :mod:`~strata.plans.graded_jobs`: grouped graded and request files, holdout, mean and bias baselines.
* :mod:`~strata.plans.mf_jobs`: matrix factorisation fit, learning curve, grid, recommender run.
* :mod:`~strata.plans.model_jobs`: the stored model: vectors check, scoring, damped biases, store.
* :mod:`~strata.plans.update_jobs`: incremental update rules, gate, sweeps, ablation, searches.
* :mod:`~strata.plans.build_jobs`: the truncated-SVD base model.
* :mod:`~strata.plans.profile_jobs`: summaries, histograms, densities, spectra.
* :mod:`~strata.plans.stream_jobs`: Structured Streaming replays of the rating export.
"""
