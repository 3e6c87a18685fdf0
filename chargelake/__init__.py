"""Spark-native lake for electric-vehicle charging telemetry.

Lands per-session meter logs as bronze, types them into silver readings and
sessions, builds the gold session and daily site marts, checks data quality,
and answers dashboard, load, solar and price questions, all as DataFrame
plans that Catalyst optimises.
"""
