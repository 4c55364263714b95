"""Brute-force reference implementations of the numerical methods, based on their textbook definitions."""

import numpy as np


def fit_spline_svd(
    knots: np.ndarray, values: np.ndarray, targets: np.ndarray, damping=1e-9
) -> np.ndarray:
    """Fit a damped biharmonic spline to one column of values using a full SVD, and evaluate it at `targets`."""
    column_std = _green_function(knots, knots).std(axis=0)
    column_std[column_std == 0] = 1
    u, singular_values, vt = np.linalg.svd(_green_function(knots, knots) / column_std)
    weights = vt.T @ (
        singular_values / (singular_values**2 + damping) * (u.T @ np.asarray(values))
    )
    return _green_function(targets, knots) @ (weights / column_std)


def fit_spline_qr(
    knots: np.ndarray, values: np.ndarray, targets: np.ndarray, damping: float
) -> np.ndarray:
    """Fit the spline by QR least squares with one damping row per knot. Faster than SVD for thousands of knots."""
    n = len(knots)
    design_matrix = _green_function(knots, knots)
    column_std = design_matrix.std(axis=0)
    r = np.linalg.qr(
        np.vstack(
            [
                np.c_[design_matrix / column_std, values],
                np.eye(n, n + 1) * np.sqrt(damping),
            ]
        ),
        "r",
    )
    return _green_function(targets, knots) @ (
        np.linalg.solve(r[:n, :n], r[:n, n]) / column_std
    )


def _green_function(points: np.ndarray, knots: np.ndarray) -> np.ndarray:
    r = np.hypot(*(points[:, None, axis] - knots[:, axis] for axis in (0, 1)))
    return r**2 * (np.log(np.where(r > 0, r, 1)) - 1)


def project_mercator(longitude, latitude, lat_ts: float) -> np.ndarray:
    """Project coordinates using the logarithmic form of the ellipsoidal Mercator projection."""
    e = 0.08181919084262149
    phi = np.radians(latitude)
    phi_ts = np.radians(lat_ts)
    radius = 6378137 * np.cos(phi_ts) / np.sqrt(1 - (e * np.sin(phi_ts)) ** 2)
    ellipsoid_correction = ((1 - e * np.sin(phi)) / (1 + e * np.sin(phi))) ** (e / 2)
    northing = np.log(np.tan(np.pi / 4 + phi / 2) * ellipsoid_correction)
    return radius * np.column_stack([np.radians(longitude), northing])


def haversine_distances(points_a: np.ndarray, points_b: np.ndarray) -> np.ndarray:
    """Return pairwise haversine distances between two arrays of (longitude, latitude) points."""
    (lon1, lat1), (lon2, lat2) = (
        np.radians(points_a).T[..., None],
        np.radians(points_b).T,
    )
    hav_lat = np.sin((lat2 - lat1) / 2) ** 2
    hav_lon = np.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6371000
        * np.arcsin(np.sqrt(hav_lat + np.cos(lat1) * np.cos(lat2) * hav_lon).clip(0, 1))
    )


def find_connected_components(nodes, get_neighbours) -> list[set]:
    """Find the connected components of a graph by flood fill."""
    unvisited, components = set(nodes), []
    while unvisited:
        stack = [unvisited.pop()]
        components.append(set(stack))
        while stack:
            neighbours = unvisited.intersection(get_neighbours(stack.pop()))
            unvisited -= neighbours
            components[-1] |= neighbours
            stack += neighbours
    return components
