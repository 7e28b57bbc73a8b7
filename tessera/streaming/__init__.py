"""Incremental versions of the batch jobs over files arriving in a folder."""
