"""DataFrame operators of a bulk-change job: checks, binding, applying and reporting."""

from keyshift.operators.apply import BatchStats, MutationPlan, plan_mutations
from keyshift.operators.checks import SchemaCheckError, check_batch_schema
from keyshift.operators.conform import Conformed, conform
from keyshift.operators.report import mutation_line, render_batch, write_lines

__all__ = [
    "BatchStats", "Conformed", "MutationPlan", "SchemaCheckError", "check_batch_schema",
    "conform", "mutation_line", "plan_mutations", "render_batch", "write_lines",
]
