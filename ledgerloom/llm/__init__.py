"""Preparing text corpora for model training, as Spark jobs.

Main-text extraction, archive conversion, language identification, token files,
secret scans, benchmark decontamination, sequence packing, URL filters, quality
rules and near-duplicate detection. `queries` holds the ready-to-run jobs; every
other module is one operator with its own general interface.
"""
