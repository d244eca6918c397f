SELECT * FROM history_cells
WHERE ts IS NOT NULL AND channel IN ('j1_actual_position', 'j3_torque_command', 'cartesian_0', 'cartesian_1')
