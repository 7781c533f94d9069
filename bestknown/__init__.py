"""bestknown: record-progression analytics on Spark.

Given dated, scored entries grouped by a key hierarchy (a catalogue of
published algorithms keyed by problem family and variation, where a lower
complexity class is better), the package cleans the raw sheets, finds first
appearances and strict new records, counts them over gap-free years and
decades, and compares categories through best scores, gaps, distributions,
trade-offs and step timelines. Every operator is a DataFrame transformation.
"""

__version__ = "0.1.0"
