"""Query patterns shared by the operators. They avoid skew by splitting hot keys across tasks."""
