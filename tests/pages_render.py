"""Render made-up ratings as pages in each publisher layout, for round-trip tests."""

from __future__ import annotations

A_HEAD = ("<html><head><script>var q = '<td>x</td>';</script></head><body><table><thead><tr><th>Rk</th>"
          "<th>Team</th></tr></thead><tbody>")


def render_a(rows: list[dict]) -> str:
    out = [A_HEAD]
    for r in rows:
        cells = [f"<td>{r['rank']}</td>", f"<td><a>{r['label']}</a> <span>{r['seed']}</span></td>",
                 f"<td><a>{r['conf']}</a></td>", f"<td>{r['wins']}-{r['losses']}</td>"]
        for v in r["stats"]:
            cells.append(f"<td>{v}</td><td class='badge'><span>9</span></td>")
        out.append("<tr>" + "".join(cells) + "</tr>\n")
    out.append("</tbody></table></body></html>")
    return "".join(out)


def render_b(rows: list[dict], season: int) -> str:
    out = ['<html><body><div class="ratings-page"><h2>R</h2>']
    if season <= 2013:
        out.append("<pre>header</pre><pre><b>HOME ADVANTAGE=[ 3.22] |\n</b>")
        for r in rows:
            out.append(f"<b>&nbsp {r['rank']:4d}  {r['label']}* =</b>")
            out.append(f"<font>&nbsp {r['rating']:6.2f}</font>")
            out.append(f"<font>&nbsp {r['wins']:3d} {r['losses']:3d}  {r['sched']}(  {r['sched_rank']}) "
                       f"{r['w1']:3d} {r['l1']:3d}  | {r['w2']:3d} {r['l2']:3d}  |</font>")
            out.append(f"<font>&nbsp {r['pred']:6.2f} {r['pred_rank']:4d}</font>")
            out.append("<font>&nbsp  1.00  1</font><font>&nbsp  2.00  2\n</font>")
        out.append("</pre>")
    else:
        out.append("<p><font>HOME ADVANTAGE=[ 2.9] |</font></p><pre>\n")
        for r in rows:
            f = [f"&nbsp {r['rank']:4d}  {r['label']} =", f"&nbsp {r['rating']:6.2f}",
                 f"&nbsp {r['wins']:3d} {r['losses']:3d}  {r['sched']}(  {r['sched_rank']}) "
                 f"{r['w1']:3d} {r['l1']:3d}  | {r['w2']:3d} {r['l2']:3d}", "|"]
            pred = f"&nbsp {r['pred']:6.2f} {r['pred_rank']:4d}"
            if season <= 2015:
                f += ["&nbsp  1.00  1", "|", pred + " |", "&nbsp  2.00  2"]
            else:
                f += [pred, "&nbsp  1.00  1", "|", "&nbsp  2.00  2"]
            out.append("".join(f"<font>{x}</font>" for x in f) + "\n")
        out.append("</pre>")
    out.append("</div></body></html>")
    return "".join(out)
