"""Readers and writers: raw JSON, pages, snapshots, summary CSV, lake and warehouse folders."""
