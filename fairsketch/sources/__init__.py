"""Readers and writers: point files, item streams, center sets, hash families and sketches."""
