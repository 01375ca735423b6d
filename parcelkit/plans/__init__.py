"""Jobs: read the input tables from a folder, run the operators, publish results.

Every job is a function of (spark, data_dir) returning the result DataFrame.
Jobs whose purpose is to publish (core tables, derived tables, files) write
under the session's output root (see ``parcelkit.session.warehouse_dir``) and
return what they wrote, read back, so later steps start from the stored table
instead of recomputing its lineage.
"""
