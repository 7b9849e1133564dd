"""Whole jobs wired from operators: the advice pipeline and its reports."""
