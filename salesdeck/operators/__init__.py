"""Reusable relational steps: first row per key, checked broadcasts, spines, rankings, drill-downs."""
