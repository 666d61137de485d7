"""Sinks for collections: published directories, JSON Lines and a document database."""
