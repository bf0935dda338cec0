"""Preparation of training text: language identification, deduplication,
licence and secret scans, decontamination, mixing, chat formatting, web
archives and exact vector search, each as a DataFrame operator with a job over
the tables of a data folder."""
