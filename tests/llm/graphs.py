"""Reference implementation of connected components, used to verify the distributed version."""

from collections import defaultdict


def find_connected_components(nodes, edges):
    neighbours, components = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in components:
                components[node] = root
                stack += neighbours[node]
    return components
