"""Readers and writers: tables, post-log text, forum exports, vocabulary and the stats store."""
