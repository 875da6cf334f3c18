"""Parse the CSV files delivered by brokers, desks and vendors into typed rows.

Each file has its own header, so these plans start from whole files: the ``inbox_files`` table, or a
folder read by :func:`closebook.sources.inbox.read_inbox`. A malformed file never fails a load.
"""
