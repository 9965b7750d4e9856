-- An expression: the level of the ratio in column strain_ratio.
if(strain_ratio >= 0.9, 'CRITICAL', if(strain_ratio >= 0.75, 'ELEVATED', 'NORMAL'))
