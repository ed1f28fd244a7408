"""Operators: functions from DataFrames to a DataFrame.

They take their thresholds, windows and clock as arguments and run unchanged
on batch and streaming input where the semantics allow.
"""
