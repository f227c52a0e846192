"""armscope: A/B experiment analytics on Spark DataFrames.

Resolves anonymous and signed-in identities into experimental units, audits the
assignment, describes funnel conversion, value and engagement by segment, and
produces scorecards with p-values, confidence intervals, minimum detectable
effects and false-discovery control, all as lazy DataFrame transformations.
"""

from armscope.analysis import Analysis
from armscope.experiment import DEFAULT, Experiment
from armscope.sources.readers import read_inputs

__all__ = ["Analysis", "DEFAULT", "Experiment", "read_inputs"]
