"""Recurring business questions: peak pickup times and top zones by rides and revenue."""
