"""End-to-end jobs: read the raw tables of a data folder, run, save, return.

Every job function takes ``(spark, data_dir)``; jobs whose purpose includes
saving output write under the session's shared checkpoint folder
(see :mod:`logweave.session`) or an explicit ``out_dir``, and return the
saved result read back from storage.
"""
