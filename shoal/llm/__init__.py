"""Training-text operators: filtering, de-duplication, decontamination,
sanitising, formatting, archiving, licensing, mixing and vector search.

Each module holds one operator that takes and returns DataFrames, plus a
query function of (spark, folder) that applies it to the tables of a folder.
"""
