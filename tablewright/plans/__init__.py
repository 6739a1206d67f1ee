"""Analytic jobs built from the operators, one subpackage per subject area."""
