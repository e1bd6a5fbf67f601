"""Simple, unoptimized reference implementations for validating the distributed algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict, deque

from tests.helpers import get_values


def solve_max_flow(variables: list[dict], cell_key) -> tuple[int, set]:
    """Return the max flow, found by augmenting paths, and the campaigns underfilled in some optimal plan."""
    residual = defaultdict(Counter)
    for variable in variables:
        campaign_node = ("campaign", variable["campaign_id"])
        cell_node = ("cell", get_values(variable, cell_key))
        residual["source"][campaign_node] = variable["campaign_cap"]
        residual[campaign_node][cell_node] += variable["upper_bound"]
        residual[cell_node]["sink"] = variable["cell_cap"]

    def push_flow(node, amount: int) -> int:
        if node == "sink":
            return amount
        pushed = 0
        while pushed < amount and level_graph[node]:
            neighbor = level_graph[node][-1]
            flow_limit = min(amount - pushed, residual[node][neighbor])
            flow = push_flow(neighbor, flow_limit) if flow_limit else 0
            residual[node][neighbor] -= flow
            residual[neighbor][node] += flow
            pushed += flow
            if pushed < amount:
                level_graph[node].pop()
        return pushed

    total_flow = 0
    while True:
        depth, level_graph, queue = {"source": 0}, defaultdict(list), deque(["source"])
        while queue:
            node = queue.popleft()
            for neighbor in +residual[node]:
                if neighbor not in depth:
                    depth[neighbor] = depth[node] + 1
                    queue.append(neighbor)
                if depth[neighbor] == depth[node] + 1:
                    level_graph[node].append(neighbor)
        if "sink" not in depth:
            return total_flow, {node[1] for node in depth if node[0] == "campaign"}
        total_flow += push_flow("source", 2**80)


def sum_by_key(rows: list[dict], key, column: str = "buy_at_most") -> Counter:
    totals = Counter()
    for row in rows:
        totals[get_values(row, key)] += row[column]
    return totals


def assert_feasible(allocation: list[dict], cell_key) -> None:
    cell_totals = sum_by_key(allocation, cell_key)
    campaign_totals = sum_by_key(allocation, ["campaign_id"])
    for variable in allocation:
        assert 0 <= variable["buy_at_most"] <= variable["upper_bound"]
        assert cell_totals[get_values(variable, cell_key)] <= variable["cell_cap"]
        assert campaign_totals[(variable["campaign_id"],)] <= variable["campaign_cap"]


def assert_saturated(allocation: list[dict], cell_key, predicate=None) -> None:
    cell_totals = sum_by_key(allocation, cell_key)
    campaign_totals = sum_by_key(allocation, ["campaign_id"])
    for variable in filter(predicate, allocation):
        assert (
            variable["buy_at_most"] == variable["upper_bound"]
            or cell_totals[get_values(variable, cell_key)] == variable["cell_cap"]
            or campaign_totals[(variable["campaign_id"],)] == variable["campaign_cap"]
        )


def find_components(edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in list(parent)}
