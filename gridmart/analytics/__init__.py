"""Racing analytics: race pace, teammate comparisons and a win probability model."""
