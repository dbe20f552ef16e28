"""Jobs that train models on the film data and evaluate them on held-out rows."""
