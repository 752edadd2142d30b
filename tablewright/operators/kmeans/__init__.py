"""k-means clustering on the full dataset, run to convergence.

``seeding`` aggregates all rows into small cells and picks initial centroids from them. ``bounds`` runs Lloyd's
algorithm on the full data, skipping rows that cannot change cluster. ``clustering`` combines the two.
"""

from tablewright.operators.kmeans.clustering import Clustering

__all__ = ["Clustering"]
