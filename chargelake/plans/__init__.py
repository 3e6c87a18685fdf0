"""Compositions of operators: the layer chain, write jobs and runnable reports."""
