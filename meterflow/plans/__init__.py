"""Whole jobs: snapshot refresh and publication, covering copies, serving."""
