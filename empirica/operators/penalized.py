"""Exact elastic-net solutions from a Gram matrix.

The objective is  1/2 b'Gb - c'b + l1 |b|_1 + l2/2 |b|^2  with G = X'X/n
and c = X'y/n, the penalised least-squares problem
sum (y - Xb)^2 / 2n + alpha (ratio |b|_1 + (1 - ratio) |b|^2 / 2).

Coordinate descent finds the active set; the solution is then polished by
solving the optimality conditions on that set exactly and checking them on
every coordinate, so results match the exact minimiser to rounding error
rather than to a solver tolerance.  Problems are feature-sized (a few
hundred columns), so each solve is plain NumPy inside a Spark task.
"""

from __future__ import annotations

import numpy as np


def standardize(X: np.ndarray, mean=None, sd=None):
    """Z-scores with population sd; a constant column becomes 0."""
    mean = X.mean(axis=0) if mean is None else mean
    sd = X.std(axis=0) if sd is None else sd
    safe = np.where(sd > 0, sd, 1.0)
    Z = (X - mean) / safe
    Z[:, sd <= 0] = 0.0
    return Z, mean, sd


def _soft(z, t):
    return np.sign(z) * max(abs(z) - t, 0.0)


def elastic_net(G: np.ndarray, c: np.ndarray, l1: float, l2: float = 0.0,
                b0: np.ndarray | None = None, max_sweeps: int = 2000,
                polish_every: int = 5) -> np.ndarray:
    """Minimiser of 1/2 b'Gb - c'b + l1 |b|_1 + l2/2 |b|^2.

    Coordinate descent (full sweeps every fifth pass, active-set sweeps in
    between) until the exact active-set solution satisfies the optimality
    conditions; if the sweep budget runs out first, :func:`_active_set` goes on
    from the descent iterate until they hold.
    """
    p = len(c)
    G = np.ascontiguousarray(G)
    if l1 == 0.0 and l2 > 0.0:
        return np.linalg.solve(G + l2 * np.eye(p), c)
    b = np.zeros(p) if b0 is None else b0.astype(float).copy()
    if b0 is not None:
        polished = _polish(G, c, l1, l2, b)
        if polished is not None:
            return polished
    diag = np.diag(G).copy()
    denom = diag + l2
    live = denom > 0
    r = c - G @ b
    next_polish = polish_every
    for sweep in range(max_sweeps):
        full = sweep % 5 == 0
        coords = range(p) if full else np.flatnonzero(b)
        delta = 0.0
        for j in coords:
            if not live[j]:
                continue
            old = b[j]
            new = _soft(r[j] + diag[j] * old, l1) / denom[j]
            if new != old:
                r -= G[j] * (new - old)
                b[j] = new
                delta = max(delta, abs(new - old) * np.sqrt(diag[j]))
        if full and delta < 1e-13:
            break
        if sweep + 1 == next_polish:
            # Polishing costs a few small solves: retry at doubling intervals.
            polished = _polish(G, c, l1, l2, b)
            if polished is not None:
                return polished
            next_polish *= 2
    polished = _polish(G, c, l1, l2, b)
    return polished if polished is not None else _active_set(G, c, l1, l2, b)


def _active_set(G, c, l1, l2, b, kkt_tol: float = 1e-9):
    """Exact minimiser from any start, by steps that never raise the objective.

    On the active set the iterate moves towards the solution for its signs, but
    only until the first coefficient reaches zero and leaves.  Once the set is
    solved, the coordinate that most violates its condition joins.  Raises
    ArithmeticError if the optimality conditions cannot be met.
    """
    H = G + l2 * np.eye(len(c))
    tol = kkt_tol * max(1.0, np.abs(c).max())
    b, signs = b.copy(), np.sign(b)
    for _ in range(100 * len(c) + 1000):
        idx = np.flatnonzero(signs)
        grad = c - H @ b
        rest = grad[idx] - l1 * signs[idx]
        if np.abs(rest).max(initial=0.0) <= tol:
            viol = np.where(signs == 0, np.abs(grad) - l1, -np.inf)
            j = int(np.argmax(viol))
            if viol[j] <= tol:
                return b
            signs[j] = np.sign(grad[j])
            continue
        A = H[np.ix_(idx, idx)]
        step, length = np.linalg.lstsq(A, rest, rcond=None)[0], 1.0
        stray = rest - A @ step
        if np.abs(stray).max() > tol:  # collinear features: the objective falls along a line until a sign changes
            step, length = stray, np.inf
        room = np.full(len(idx), np.inf)
        back = signs[idx] * step < 0
        room[back] = -b[idx][back] / step[back]
        length = min(length, room.min())
        if not np.isfinite(length):
            break
        b[idx] += length * step
        gone = idx[room <= length]
        b[gone] = signs[gone] = 0.0
    raise ArithmeticError(f"no solution meets the optimality conditions at penalties {l1:g} and {l2:g}")


def _polish(G, c, l1, l2, b, kkt_tol: float = 1e-9, max_steps: int = 50):
    """Exact solution from the active set of ``b``, refined by an active-set
    iteration; None when it does not settle.

    On the active set A with signs s the optimum solves
    (G_AA + l2 I) b_A = c_A - l1 s_A.  A coordinate whose solved sign
    disagrees leaves A; the inactive coordinate that most violates
    |c_j - (Gb)_j| <= l1 joins it.
    """
    p = len(b)
    active = list(np.flatnonzero(b))
    signs = {j: np.sign(b[j]) for j in active}
    scale = max(1.0, np.abs(c).max())
    for _ in range(max_steps):
        out = np.zeros(p)
        if active:
            idx = np.array(active)
            s = np.array([signs[j] for j in active])
            A = G[np.ix_(idx, idx)] + l2 * np.eye(len(idx))
            rhs = c[idx] - l1 * s
            try:
                sol = np.linalg.solve(A, rhs)
            except np.linalg.LinAlgError:
                sol = np.linalg.lstsq(A, rhs, rcond=None)[0]
            wrong = [j for j, v, sg in zip(active, sol, s) if np.sign(v) != sg]
            if wrong:
                active = [j for j in active if j not in wrong]
                continue
            out[idx] = sol
        grad = c - G @ out - l2 * out
        viol = np.abs(grad) - l1
        viol[active] = -np.inf
        j = int(np.argmax(viol))
        if viol[j] <= kkt_tol * scale:
            return out
        active.append(j)
        signs[j] = np.sign(grad[j])
    return None


def lasso_path(G: np.ndarray, c: np.ndarray, alphas, max_steps: int | None = None,
               cond_limit: float = 1e10) -> np.ndarray:
    """Exact lasso solutions of 1/2 b'Gb - c'b + alpha |b|_1 for each alpha.

    Homotopy: between breakpoints the solution on a fixed active set A with
    signs s is linear in the penalty, b_A = G_AA^-1 c_A - alpha G_AA^-1 s_A,
    so every grid penalty in a segment is read off exactly.  A segment ends
    where an inactive coordinate's correlation reaches the penalty (it
    joins) or an active coefficient reaches zero (it leaves).  If the active
    Gram block turns ill-conditioned (exactly collinear features) or the
    step budget runs out, the remaining penalties fall back to coordinate
    descent warm-started from the last exact solution.
    """
    alphas = np.asarray(alphas, dtype=float)
    p = len(c)
    out = np.zeros((len(alphas), p))
    order = list(np.argsort(alphas)[::-1])
    lam = float(np.abs(c).max()) if p else 0.0
    # Penalties at or above the largest correlation give the zero solution.
    while order and alphas[order[0]] >= lam:
        order.pop(0)
    if not order:
        return out
    active = [int(np.argmax(np.abs(c)))]
    signs = [float(np.sign(c[active[0]]))]
    steps = max_steps if max_steps is not None else 20 * p + 100
    # Once the active set spans the design, only departures remain (with
    # more features than rows the join ratios there are 0/0 rounding noise).
    rank = int(np.linalg.matrix_rank(G))
    b_last = np.zeros(p)
    # The coordinate of the last event may not undo it at once: its ratio
    # then sits at the current penalty up to rounding.
    last = -1
    for _ in range(steps):
        idx = np.array(active)
        A = G[np.ix_(idx, idx)]
        if np.linalg.cond(A) > cond_limit:
            break
        s = np.array(signs)
        u = np.linalg.solve(A, c[idx])
        w = np.linalg.solve(A, s)
        inactive = np.setdiff1d(np.arange(p), idx)
        a = c[inactive] - G[np.ix_(inactive, idx)] @ u
        d = G[np.ix_(inactive, idx)] @ w
        nxt, event = 0.0, None
        with np.errstate(divide="ignore", invalid="ignore"):
            for sgn in (1.0, -1.0) if len(active) < rank else ():
                gap = sgn - d
                cand = a / gap
                ok = (cand < lam * (1 - 1e-12)) & (cand > nxt) & np.isfinite(cand) \
                    & (np.abs(gap) > 1e-9) & (inactive != last)
                if ok.any():
                    k = int(np.argmax(np.where(ok, cand, -np.inf)))
                    nxt, event = float(cand[k]), ("join", int(inactive[k]), sgn)
            cand = u / w
            ok = (cand < lam * (1 - 1e-12)) & (cand > nxt) & np.isfinite(cand) & (idx != last)
            if ok.any():
                k = int(np.argmax(np.where(ok, cand, -np.inf)))
                nxt, event = float(cand[k]), ("leave", k, 0.0)
        while order and alphas[order[0]] >= nxt:
            i = order.pop(0)
            out[i, idx] = u - alphas[i] * w
        b_last = np.zeros(p)
        b_last[idx] = u - nxt * w
        if not order or event is None:
            return _checked(G, c, alphas, out)
        lam = nxt
        if event[0] == "join":
            active.append(event[1])
            signs.append(event[2])
            last = event[1]
        else:
            last = active[event[1]]
            del active[event[1]]
            del signs[event[1]]
            if not active:
                return _checked(G, c, alphas, out)
    b = b_last
    for i in order:
        b = elastic_net(G, c, float(alphas[i]), 0.0, b0=b)
        out[i] = b
    return _checked(G, c, alphas, out)


def _checked(G, c, alphas, path, kkt_tol: float = 1e-9):
    """Re-solve, warm-started, any path solution failing the lasso optimality
    conditions (rounding near collinear features)."""
    scale = max(1.0, float(np.abs(c).max()))
    for i, a in enumerate(alphas):
        b = path[i]
        g = c - G @ b
        on = b != 0
        err = max(np.abs(g[on] - a * np.sign(b[on])).max(initial=0.0),
                  (np.abs(g[~on]) - a).max(initial=0.0))
        if err > kkt_tol * scale:
            path[i] = elastic_net(G, c, float(a), 0.0, b0=b)
    return path


def elastic_net_path(G, c, alphas, ratio: float, max_sweeps: int = 300) -> np.ndarray:
    """Solutions for each alpha (any order), warm-started from large to small.

    A pure lasso (``ratio == 1``) takes the exact homotopy path.

    Along a path, neighbouring penalties start from each other's solution,
    so a small sweep budget per penalty suffices except where the design is
    rank-deficient and the penalty is tiny; there the active-set steps finish
    the solution.
    """
    if ratio == 1.0:
        return lasso_path(G, c, alphas)
    order = np.argsort(alphas)[::-1]
    out = np.zeros((len(alphas), len(c)))
    b = np.zeros(len(c))
    for i in order:
        a = alphas[i]
        b = elastic_net(G, c, a * ratio, a * (1 - ratio), b0=b, max_sweeps=max_sweeps)
        out[i] = b
    return out


def ridge(XtX: np.ndarray, Xty: np.ndarray, penalty: float) -> np.ndarray:
    """argmin sum (y - Xb)^2 + penalty |b|^2."""
    return np.linalg.solve(XtX + penalty * np.eye(len(Xty)), Xty)
