SELECT bridge, member, weight, edge_rows FROM bridge_members
