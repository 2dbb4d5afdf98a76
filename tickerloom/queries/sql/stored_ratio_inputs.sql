-- uses: ratio_inputs
FROM ratio_inputs
